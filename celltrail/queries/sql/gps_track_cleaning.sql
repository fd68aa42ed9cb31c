WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        hash_number_a,
        struct_pack(log_id, logged_at, lat, lon) AS fix,
        row_number() OVER (PARTITION BY hash_number_a ORDER BY logged_at, log_id) AS step
    FROM fixes
    WHERE logged_at IS NOT NULL
),
walk AS (
    SELECT hash_number_a, step, fix.log_id, true AS kept, NULL::BIGINT AS anchor_log_id, fix AS anchor
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT hash_number_a, step, fix.log_id, reachable, anchor.log_id, if(reachable, fix, anchor)
    FROM (
        SELECT n.*, anchor, 2 * 6371000 * asin(sqrt(
            pow(sin(radians(fix.lat - anchor.lat) / 2), 2)
            + cos(radians(anchor.lat)) * cos(radians(fix.lat)) * pow(sin(radians(fix.lon - anchor.lon) / 2), 2)
        )) <= 343.0 * (date_diff('microsecond', anchor.logged_at, fix.logged_at) / 1e6) AS reachable
        FROM walk w JOIN numbered n ON n.hash_number_a = w.hash_number_a AND n.step = w.step + 1
    )
)
SELECT log_id, hash_number_a, kept, anchor_log_id FROM walk
