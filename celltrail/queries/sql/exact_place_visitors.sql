SELECT lat, lon, count(*), count(DISTINCT hash_number_a) FROM positions WHERE hash_number_a IS NOT NULL
GROUP BY ALL
