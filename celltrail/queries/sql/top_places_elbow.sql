WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hash_number_a ORDER BY n DESC, lat, lon) AS rank
    FROM (SELECT hash_number_a, lat, lon, count(*) AS n FROM positions WHERE hash_number_a IS NOT NULL GROUP BY ALL)
),
point_costs AS (
    SELECT p.hash_number_a, k, p.rank, min(p.n * (pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2))) AS cost
    FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS k FROM ranked) p
    JOIN ranked c ON c.hash_number_a = p.hash_number_a AND c.rank <= k AND c.rank <= 6
    GROUP BY ALL
),
drops AS (
    SELECT *, round(lag(cost) OVER (PARTITION BY hash_number_a ORDER BY k) - cost, 6) AS gain
    FROM (SELECT hash_number_a, k, sum(cost) AS cost FROM point_costs GROUP BY ALL)
)
SELECT
    hash_number_a, k, cost,
    row_number() OVER (PARTITION BY hash_number_a ORDER BY gain DESC NULLS LAST, k DESC) = 1 AS chosen
FROM drops
