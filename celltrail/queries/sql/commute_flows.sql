WITH placed AS (SELECT * FROM favourite_positions JOIN nearest_areas USING (lat, lon))
SELECT
    h.area_id AS home_area_id,
    w.area_id AS work_area_id,
    count(*) AS n_subscribers,
    count(*) FILTER (h.lat <> w.lat OR h.lon <> w.lon) AS n_moving
FROM placed h JOIN placed w USING (hash_number_a)
WHERE h.role = 'home' AND w.role = 'work'
GROUP BY h.area_id, w.area_id
