SELECT
    delivered_at,
    floor(date_diff('day', datetime::DATE, delivered_at::DATE) / 7)::BIGINT AS weeks_late,
    count(*) AS n_records,
    count(DISTINCT hash_number_a) AS n_subscribers
FROM all_parsed
WHERE delivered_at IS NOT NULL
GROUP BY ALL
