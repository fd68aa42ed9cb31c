WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (lat <> lat_before OR lon <> lon_before) OVER own AS stay_no
    FROM moves
    WINDOW own AS (PARTITION BY hash_number_a ORDER BY datetime, lat, lon)
),
stays AS (
    SELECT
        hash_number_a, stay_no, lat, lon, min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS n_records
    FROM numbered
    GROUP BY ALL
)
SELECT *, date_diff('second', last_seen, lead(first_seen) OVER own) AS seconds_to_next
FROM stays
WINDOW own AS (PARTITION BY hash_number_a ORDER BY stay_no)
