SELECT
    hash_number_a AS number_a, hash_tariff AS tariff, event, event_sub AS sub_event,
    network_service_direction AS direction, event_start_date AS event_timestamp, y AS lat, x AS lon,
    CASE WHEN regexp_full_match(cost, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(cost, ',', '.')::DOUBLE
    END AS cost,
    hash_number_b AS number_b, number_b_category,
    CASE WHEN regexp_full_match(call_duration_minutes, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(call_duration_minutes, ',', '.')::DOUBLE
    END AS duration,
    CASE WHEN regexp_full_match(data_volume_mb, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN replace(data_volume_mb, ',', '.')::DOUBLE
    END AS data_volume,
    hash_accum_code AS accum_code, device_type,
    CASE WHEN regexp_full_match(phone_price_category, '[0-9]{1,9}')
        THEN phone_price_category::INT
    END AS device_price_category,
    interest_1 AS interest1, interest_2 AS interest2, interest_3 AS interest3, interest_4 AS interest4,
    interest_5 AS interest5, datetime::DATE AS event_date
FROM parsed
