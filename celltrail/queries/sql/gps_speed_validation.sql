SELECT
    log_id,
    CASE
        WHEN l.lat IS NULL OR l.lon IS NULL THEN 'no_reading'
        WHEN NOT (abs(l.lat) <= 90 AND abs(l.lon) <= 180) THEN 'out_of_range'
        WHEN l.hash_number_a IS NULL OR l.logged_at IS NULL THEN 'unplaced'
        WHEN metres > 343.0 * seconds THEN 'too_fast'
        ELSE 'valid'
    END AS status,
    seconds,
    metres
FROM logs l LEFT JOIN steps USING (log_id)
