WITH arrivals AS (
    SELECT min(coalesce(delivered_at, '-infinity'::TIMESTAMP)) AS first_arrival, * EXCLUDE (delivered_at)
    FROM all_records
    GROUP BY ALL
)
SELECT delivered_at, n_received, n_inserted, n_received - n_inserted AS n_skipped, n_stored
FROM (
    SELECT
        *,
        (SELECT count(*) FROM arrivals WHERE first_arrival = delivered_at) AS n_inserted,
        (SELECT count(*) FROM arrivals WHERE isfinite(first_arrival) AND first_arrival <= delivered_at)
            + (SELECT count(*) FROM call_records) AS n_stored
    FROM (SELECT delivered_at, count(*) AS n_received FROM late_records GROUP BY ALL)
)
