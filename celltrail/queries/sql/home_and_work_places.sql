SELECT
    hash_number_a,
    h.lat AS home_lat, h.lon AS home_lon, coalesce(h.n, 0) AS n_home,
    w.lat AS work_lat, w.lon AS work_lon, coalesce(w.n, 0) AS n_work,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(w.lat - h.lat) / 2), 2)
        + cos(radians(h.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - h.lon) / 2), 2)
    )) AS commute_metres
FROM (SELECT DISTINCT hash_number_a FROM trail)
LEFT JOIN (SELECT * FROM favourite_positions WHERE role = 'home') h USING (hash_number_a)
LEFT JOIN (SELECT * FROM favourite_positions WHERE role = 'work') w USING (hash_number_a)
