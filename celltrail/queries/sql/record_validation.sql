SELECT
    hash_number_a IS NULL AS no_subscriber,
    datetime IS NULL AS bad_time,
    y IS NULL OR x IS NULL AS bad_coordinates,
    y IS NOT NULL AND x IS NOT NULL AND (abs(y) > 90 OR abs(x) > 180) AS out_of_range,
    count(*) AS n_records,
    count(DISTINCT parsed) AS n_distinct
FROM parsed
GROUP BY ALL
