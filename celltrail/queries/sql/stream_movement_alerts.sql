WITH sightings AS (
    SELECT hash_number_a, datetime, y AS lat, x AS lon, delivered_at
    FROM all_parsed
    WHERE delivered_at IS NOT NULL AND hash_number_a IS NOT NULL AND datetime IS NOT NULL
        AND abs(y) <= 90 AND abs(x) <= 180
),
paired AS (
    SELECT
        *,
        lag(lat) OVER own AS lat_before,
        lag(lon) OVER own AS lon_before,
        date_diff('second', lag(datetime) OVER own, datetime) AS time_delta
    FROM sightings s
    WHERE NOT EXISTS (
        SELECT 1 FROM sightings e
        WHERE e.hash_number_a = s.hash_number_a AND e.delivered_at < s.delivered_at AND e.datetime >= s.datetime
    )
    WINDOW own AS (PARTITION BY hash_number_a ORDER BY datetime, lat, lon)
)
SELECT
    * EXCLUDE (lat_before, lon_before),
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(lat - lat_before) / 2), 2)
        + cos(radians(lat_before)) * cos(radians(lat)) * pow(sin(radians(lon - lon_before) / 2), 2)
    )) AS metres
FROM paired
WHERE metres > 343.0 * time_delta
