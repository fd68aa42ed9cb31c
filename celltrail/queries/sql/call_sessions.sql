SELECT
    hash_number_a,
    min(datetime) AS session_start,
    max(datetime) AS session_end,
    count(*) AS n_records,
    count(*) FILTER (is_in) AS n_in,
    count(*) FILTER (is_out) AS n_out
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hash_number_a ORDER BY datetime) AS session
    FROM (
        SELECT *, date_diff('second', lag(datetime) OVER own, datetime) >= 300 AS opens
        FROM parsed
        WHERE hash_number_a IS NOT NULL AND datetime IS NOT NULL
        WINDOW own AS (PARTITION BY hash_number_a ORDER BY datetime)
    )
)
GROUP BY hash_number_a, session
