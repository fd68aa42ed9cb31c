WITH hops AS (SELECT *, metres > 343.0 * time_delta AS impossible FROM moves WHERE lat <> lat_before OR lon <> lon_before)
SELECT
    lat,
    lon,
    count(*) AS n_hops,
    count(*) FILTER (impossible) AS n_impossible,
    count(DISTINCT hash_number_a) FILTER (impossible) AS n_subscribers
FROM (
    SELECT hash_number_a, lat, lon, impossible FROM hops
    UNION ALL
    SELECT hash_number_a, lat_before, lon_before, impossible FROM hops
)
GROUP BY lat, lon
