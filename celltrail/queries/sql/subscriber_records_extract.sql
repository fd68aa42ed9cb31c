SELECT hash_number_a, datetime, event, network_service_direction, hash_number_b, y AS lat, x AS lon
FROM parsed
WHERE hash_number_a IN (SELECT hash_number_a FROM labelled WHERE label = 1)
