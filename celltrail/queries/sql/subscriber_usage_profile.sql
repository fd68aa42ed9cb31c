SELECT
    hash_number_a,
    count(*) AS n_records,
    coalesce(round(sum(CASE WHEN regexp_full_match(cost, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(cost, ',', '.')::DOUBLE
    END), 4), 0) AS total_cost,
    coalesce(round(sum(CASE WHEN regexp_full_match(call_duration_minutes, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(call_duration_minutes, ',', '.')::DOUBLE
    END), 4), 0) AS total_minutes,
    coalesce(round(sum(CASE WHEN regexp_full_match(data_volume_mb, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(data_volume_mb, ',', '.')::DOUBLE
    END), 4), 0) AS total_mb,
    count(DISTINCT hash_number_b) FILTER (hash_number_b <> hash_number_a) AS n_contacts,
    list_unique(flatten(list([interest_1, interest_2, interest_3, interest_4, interest_5])))::BIGINT AS n_interests,
    first(hash_tariff ORDER BY datetime DESC, hash_tariff DESC)
        FILTER (hash_tariff IS NOT NULL AND datetime IS NOT NULL) AS last_tariff
FROM parsed
WHERE hash_number_a IS NOT NULL
GROUP BY hash_number_a
