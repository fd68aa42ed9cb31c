SELECT
    hash_number_a, datetime, lat, lon, time_delta, metres,
    coalesce(metres <= 343.0 * time_delta, true) AS is_valid_coord
FROM moves
