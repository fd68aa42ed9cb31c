SELECT
    first_arrival AS delivered_at, hash_number_a, hash_number_b, event, network_service_direction,
    datetime, weekday, y AS lat, x AS lon
FROM (
    SELECT min(delivered_at) AS first_arrival, * EXCLUDE (delivered_at)
    FROM all_workdays
    WHERE delivered_at IS NOT NULL
    GROUP BY ALL
)
