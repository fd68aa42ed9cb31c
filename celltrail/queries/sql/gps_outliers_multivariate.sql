WITH centred AS (
    SELECT
        *,
        lat - avg(lat) OVER own AS dy,
        lon - avg(lon) OVER own AS dx,
        var_pop(lat) OVER own + 0.000001 AS vy,
        var_pop(lon) OVER own + 0.000001 AS vx,
        covar_pop(lat, lon) OVER own AS c,
        count(*) OVER own AS n
    FROM fixes
    WINDOW own AS (PARTITION BY hash_number_a)
)
SELECT
    log_id, hash_number_a, score,
    row_number() OVER (PARTITION BY hash_number_a ORDER BY round(score, 6) DESC, log_id DESC) <= n // 10 AS is_outlier
FROM (SELECT *, (dy * dy * vx - 2 * dy * dx * c + dx * dx * vy) / (vy * vx - c * c) AS score FROM centred)
