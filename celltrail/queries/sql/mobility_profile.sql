SELECT
    hash_number_a,
    is_workday,
    count(*) AS n_records,
    count(DISTINCT (lat, lon)) AS n_positions,
    avg(lat) AS centre_lat,
    avg(lon) AS centre_lon,
    sqrt(var_pop(lat) + var_pop(lon)) AS radius,
    max(share) AS top_share,
    avg(ln(1 / share)) AS entropy
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY hash_number_a, is_workday, lat, lon)
            / count(*) OVER (PARTITION BY hash_number_a, is_workday) AS share
    FROM (SELECT *, isodow(datetime) <= 5 AS is_workday FROM trail)
)
GROUP BY hash_number_a, is_workday
