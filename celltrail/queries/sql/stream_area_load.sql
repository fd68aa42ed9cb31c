SELECT
    area_id,
    date_trunc('hour', datetime) AS hour_start,
    count(*) AS n_records,
    count(*) FILTER (is_in) AS n_in,
    count(*) FILTER (is_out) AS n_out
FROM positions JOIN nearest_areas USING (lat, lon)
WHERE datetime IS NOT NULL
GROUP BY area_id, hour_start
