-- Terms that the other statements build on. In parsed records, y and x are the numeric latitude and longitude.
WITH
all_records AS (
    SELECT NULL::TIMESTAMP AS delivered_at, * FROM call_records
    UNION ALL BY NAME
    SELECT * FROM late_records
),
all_parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(lat, '[+-]?[0-9]+[.,][0-9]+') THEN replace(lat, ',', '.')::DOUBLE END AS y,
        CASE WHEN regexp_full_match(lon, '[+-]?[0-9]+[.,][0-9]+') THEN replace(lon, ',', '.')::DOUBLE END AS x,
        CASE WHEN regexp_full_match(event_start_date, '[0-9]{2}[A-Za-z]{3}[0-9]{2}:([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            THEN try_strptime(event_start_date[1:5] || '20' || event_start_date[6:], '%d%b%Y:%H:%M:%S')
        END AS datetime,
        coalesce(regexp_full_match(network_service_direction, '(?i)incoming'), false) AS is_in,
        coalesce(regexp_full_match(network_service_direction, '(?i)outgoing'), false) AS is_out
    FROM all_records
),
all_workdays AS (
    SELECT *, isodow(datetime)::INT AS weekday, isoyear(datetime)::INT AS iso_year, week(datetime)::INT AS year_week
    FROM all_parsed
    WHERE y IS NOT NULL AND x IS NOT NULL AND isodow(datetime) <= 5
),
parsed AS (SELECT * FROM all_parsed WHERE delivered_at IS NULL),
workdays AS (SELECT * FROM all_workdays WHERE delivered_at IS NULL),
positions AS (SELECT * REPLACE (y AS lat, x AS lon) FROM parsed WHERE abs(y) <= 90 AND abs(x) <= 180),
trail AS (SELECT * FROM positions WHERE hash_number_a IS NOT NULL AND datetime IS NOT NULL),
moves AS (
    SELECT
        *,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - lat_before) / 2), 2)
            + cos(radians(lat_before)) * cos(radians(lat)) * pow(sin(radians(lon - lon_before) / 2), 2)
        )) AS metres
    FROM (
        SELECT
            *,
            lag(lat) OVER own AS lat_before,
            lag(lon) OVER own AS lon_before,
            lag(datetime) OVER own AS time_before,
            date_diff('second', lag(datetime) OVER own, datetime) AS time_delta
        FROM trail
        WINDOW own AS (PARTITION BY hash_number_a ORDER BY datetime, lat, lon, device_type NULLS FIRST)
    )
),
favourite_positions AS (
    SELECT hash_number_a, role, lat, lon, count(*) AS n
    FROM (
        SELECT *, CASE
            WHEN hour(datetime) >= 22 OR hour(datetime) < 6 THEN 'home'
            WHEN hour(datetime) BETWEEN 9 AND 17 AND isodow(datetime) <= 5 THEN 'work'
        END AS role
        FROM trail
    )
    GROUP BY hash_number_a, role, lat, lon
    QUALIFY row_number() OVER (PARTITION BY hash_number_a, role ORDER BY n DESC, lat, lon) = 1
),
nearest_areas AS (
    SELECT p.lat, p.lon, (
        SELECT area_id FROM service_areas a
        ORDER BY (p.lat - a.lat) * (p.lat - a.lat) + (p.lon - a.lon) * (p.lon - a.lon), area_id
        LIMIT 1
    ) AS area_id
    FROM (SELECT DISTINCT lat, lon FROM positions) p
),
file_lines AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"\\]|\\["\\])*"|[^",]*),)*')
            THEN regexp_extract_all(line || ',', '("(?:[^"\\]|\\["\\])*"|[^",]*),', 1)
        END AS fields
    FROM call_files
),
good_label_lines AS (
    SELECT trim(parts[1], ' ') AS hash_number_a, try_cast(trim(parts[2], ' ') AS INT) AS label
    FROM (SELECT string_split(line, '|') AS parts FROM label_lines)
    WHERE len(parts) = 2 AND trim(parts[1], ' ') <> '' AND trim(parts[2], ' ') IN ('0', '1')
),
labelled AS (
    SELECT hash_number_a, min(label) AS label FROM good_label_lines GROUP BY ALL HAVING count(DISTINCT label) = 1
),
logs AS (SELECT DISTINCT * FROM app_logs),
active AS (
    SELECT hash_number_a, count(*) AS n_logs, count(app_name) AS n_terms
    FROM logs WHERE hash_number_a IS NOT NULL GROUP BY ALL HAVING count(*) >= 50
),
active_usage AS (
    SELECT hash_number_a, app_name, count(*) AS n_uses
    FROM logs SEMI JOIN active USING (hash_number_a) WHERE app_name IS NOT NULL GROUP BY ALL
),
fixes AS (SELECT * FROM logs WHERE hash_number_a IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180),
steps AS (
    SELECT
        *,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - lat_before) / 2), 2)
            + cos(radians(lat_before)) * cos(radians(lat)) * pow(sin(radians(lon - lon_before) / 2), 2)
        )) AS metres
    FROM (
        SELECT
            *,
            lag(lat) OVER own AS lat_before,
            lag(lon) OVER own AS lon_before,
            date_diff('microsecond', lag(logged_at) OVER own, logged_at) / 1e6 AS seconds
        FROM fixes
        WHERE logged_at IS NOT NULL
        WINDOW own AS (PARTITION BY hash_number_a ORDER BY logged_at, log_id)
    )
),
app_sessions AS (
    SELECT hash_number_a, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS n_logs
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hash_number_a ORDER BY logged_at) AS session
        FROM (
            SELECT *, logged_at >= lag(logged_at) OVER own + INTERVAL 300 SECONDS AS opens
            FROM logs
            WHERE hash_number_a IS NOT NULL AND logged_at IS NOT NULL
            WINDOW own AS (PARTITION BY hash_number_a ORDER BY logged_at)
        )
    )
    GROUP BY hash_number_a, session
)
