SELECT
    file_name,
    line_no,
    len(texts)::INT AS n_fields,
    texts[1] AS hash_number_a,
    texts[2] AS hash_tariff,
    texts[3] AS event,
    texts[4] AS event_sub,
    texts[5] AS network_service_direction,
    texts[6] AS event_start_date,
    texts[7] AS lat,
    texts[8] AS lon,
    texts[9] AS cost,
    texts[10] AS hash_number_b,
    texts[11] AS number_b_category,
    texts[12] AS call_duration_minutes,
    texts[13] AS data_volume_mb,
    texts[14] AS hash_accum_code,
    texts[15] AS device_type,
    texts[16] AS phone_price_category,
    texts[17] AS interest_1,
    texts[18] AS interest_2,
    texts[19] AS interest_3,
    texts[20] AS interest_4,
    texts[21] AS interest_5
FROM (
    SELECT *, [
        nullif(CASE WHEN field[1] = '"' THEN regexp_replace(field[2:-2], '\\(.)', '\1', 'g') ELSE field END, '')
        FOR field IN fields
    ] AS texts
    FROM file_lines
    WHERE NOT is_header AND line <> '' AND fields IS NOT NULL
)
