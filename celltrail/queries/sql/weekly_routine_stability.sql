WITH cells AS (
    SELECT hash_number_a, date_trunc('week', datetime)::DATE AS monday, weekday, is_in, count(*) AS n
    FROM workdays
    WHERE hash_number_a IS NOT NULL AND (is_in OR is_out)
    GROUP BY ALL
),
weeks AS (
    SELECT c.hash_number_a, c.monday, sqrt(sum(c.n * c.n)) AS norm, coalesce(sum(c.n * b.n), 0) AS product
    FROM cells c
    LEFT JOIN cells b
        ON (b.hash_number_a, b.monday + 7, b.weekday, b.is_in) = (c.hash_number_a, c.monday, c.weekday, c.is_in)
    GROUP BY c.hash_number_a, c.monday
)
SELECT
    w.hash_number_a,
    count(*) AS n_weeks,
    count(b.norm) AS n_pairs,
    avg(w.product / w.norm / b.norm) AS mean_similarity,
    min(w.product / w.norm / b.norm) AS min_similarity
FROM weeks w
LEFT JOIN weeks b ON b.hash_number_a = w.hash_number_a AND b.monday + 7 = w.monday
GROUP BY ALL
