SELECT
    hash_number_a,
    count(*) AS n_records,
    count(y + x) AS n_located,
    min(datetime) AS first_seen,
    max(datetime) AS last_seen,
    count(DISTINCT datetime::DATE) AS active_days
FROM parsed
GROUP BY ALL
