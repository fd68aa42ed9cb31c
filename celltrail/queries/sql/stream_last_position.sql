SELECT hash_number_a, datetime AS last_seen, lat, lon, count(*) OVER (PARTITION BY hash_number_a) AS n_records
FROM trail
QUALIFY row_number() OVER (PARTITION BY hash_number_a ORDER BY datetime DESC, lat DESC, lon DESC) = 1
