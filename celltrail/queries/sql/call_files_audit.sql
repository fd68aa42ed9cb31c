SELECT
    file_name,
    bool_or(is_header AND strlen(line) = length(line) AND lower(replace(line, '"', '')) = concat(
        'hash_number_a,hash_tariff,event,event_sub,network_service_direction,event_start_date,lat,lon,',
        'cost,hash_number_b,number_b_category,call_duration_minutes,data_volume_mb,hash_accum_code,',
        'device_type,phone_price_category,interest_1,interest_2,interest_3,interest_4,interest_5'
    )) AS header_ok,
    count(*) FILTER (NOT is_header) AS n_lines,
    count(*) FILTER (NOT is_header AND line = '') AS n_empty,
    count(*) FILTER (NOT is_header AND fields IS NULL) AS n_broken,
    count(*) FILTER (NOT is_header AND line <> '' AND len(fields) < 21) AS n_short,
    count(*) FILTER (NOT is_header AND len(fields) = 21) AS n_complete,
    count(*) FILTER (NOT is_header AND len(fields) > 21) AS n_long
FROM file_lines
GROUP BY file_name
