WITH points AS (SELECT area_id, lat, lon, count(*) AS n FROM positions JOIN nearest_areas USING (lat, lon) GROUP BY ALL),
clusters AS (
    SELECT area_id, count(*) AS size, avg(lat) AS lat, avg(lon) AS lon, var_pop(lat) + var_pop(lon) AS spread
    FROM positions JOIN nearest_areas USING (lat, lon)
    GROUP BY area_id
),
rated AS (
    SELECT
        area_id,
        n,
        size * (pow(p.lat - own.lat, 2) + pow(p.lon - own.lon, 2) + spread) / nullif(size - 1, 0) AS inside,
        (
            SELECT min(pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2) + c.spread)
            FROM clusters c WHERE c.area_id <> p.area_id
        ) AS outside
    FROM points p JOIN clusters own USING (area_id)
)
SELECT
    area_id,
    sum(n)::BIGINT AS n_records,
    sum(n * coalesce((outside - inside) / greatest(inside, outside), 0)) / sum(n) AS silhouette
FROM rated
GROUP BY area_id
