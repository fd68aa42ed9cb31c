WITH devices AS (
    SELECT
        hash_number_a,
        count(*) AS n_logs,
        count(*) >= 50 AS is_active,
        count(DISTINCT app_name) AS n_apps,
        count(*) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS n_fixes,
        min(logged_at) AS first_seen,
        max(logged_at) AS last_seen
    FROM logs
    WHERE hash_number_a IS NOT NULL
    GROUP BY hash_number_a
),
sessions AS (
    SELECT hash_number_a, count(*) AS n, sum(date_diff('microsecond', session_start, session_end)) / 1e6 AS seconds
    FROM app_sessions
    GROUP BY hash_number_a
)
SELECT devices.*, coalesce(n, 0) AS n_sessions, coalesce(seconds, 0) AS session_seconds
FROM devices LEFT JOIN sessions USING (hash_number_a)
