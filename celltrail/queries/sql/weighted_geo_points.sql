SELECT hash_number_a, lat, lon, [lat, lon] AS features, count(*) AS weight, count(*) - count(y + x) AS n_defaulted
FROM (SELECT * REPLACE (coalesce(y, 0) + 0 AS lat, coalesce(x, 0) + 0 AS lon) FROM parsed)
WHERE hash_number_a IS NOT NULL AND phone_price_category <> '4'
GROUP BY hash_number_a, lat, lon
