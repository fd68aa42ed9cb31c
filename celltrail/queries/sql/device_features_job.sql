WITH centred AS (
    SELECT
        *,
        lat - avg(lat) OVER own AS dy,
        lon - avg(lon) OVER own AS dx,
        var_pop(lat) OVER own + 0.000001 AS vy,
        var_pop(lon) OVER own + 0.000001 AS vx,
        covar_pop(lat, lon) OVER own AS c,
        count(*) OVER own AS n
    FROM steps
    WHERE coalesce(metres <= 343.0 * seconds, true)
    WINDOW own AS (PARTITION BY hash_number_a)
),
kept AS (
    SELECT *
    FROM (SELECT *, (dy * dy * vx - 2 * dy * dx * c + dx * dx * vy) / (vy * vx - c * c) AS score FROM centred)
    QUALIFY row_number() OVER (PARTITION BY hash_number_a ORDER BY round(score, 6) DESC, log_id DESC) > n // 10
)
SELECT
    hash_number_a, n_logs, n_terms,
    coalesce(max(n), 0) AS n_valid, count(n) AS n_kept, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM active LEFT JOIN kept USING (hash_number_a)
GROUP BY hash_number_a, n_logs, n_terms
