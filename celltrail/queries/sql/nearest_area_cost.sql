SELECT
    a.area_id,
    count(p.lat) AS n_records,
    count(DISTINCT p.hash_number_a) AS n_subscribers,
    coalesce(sum(pow(p.lat - a.lat, 2) + pow(p.lon - a.lon, 2)), 0) AS cost,
    coalesce(avg(p.lat), a.lat) AS mean_lat,
    coalesce(avg(p.lon), a.lon) AS mean_lon
FROM service_areas a
LEFT JOIN (SELECT * FROM positions JOIN nearest_areas USING (lat, lon)) p ON p.area_id = a.area_id
GROUP BY a.area_id, a.lat, a.lon
