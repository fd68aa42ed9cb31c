WITH visits AS (
    SELECT hash_number_a, lat, lon, datetime::DATE AS day, min(datetime::TIME) AS came, max(datetime::TIME) AS went
    FROM trail
    WHERE isodow(datetime) <= 5
    GROUP BY ALL
    HAVING bool_or(hour(datetime) BETWEEN 9 AND 17)
),
seen AS (SELECT hash_number_a, count(DISTINCT day) AS n_days_seen FROM visits GROUP BY ALL)
SELECT
    hash_number_a,
    lat AS work_lat,
    lon AS work_lon,
    avg(epoch(came)) / 3600 AS first_hour,
    avg(epoch(went)) / 3600 AS last_hour,
    count(*) AS n_days_present,
    n_days_seen,
    count(*) / n_days_seen AS attendance
FROM visits
SEMI JOIN (FROM favourite_positions WHERE role = 'work') USING (hash_number_a, lat, lon)
JOIN seen USING (hash_number_a)
GROUP BY hash_number_a, lat, lon, n_days_seen
