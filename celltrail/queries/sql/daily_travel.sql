SELECT
    hash_number_a,
    datetime::DATE AS event_date,
    count(*) AS n_records,
    count(DISTINCT (lat, lon)) AS n_positions,
    count(*) FILTER (time_before::DATE = datetime::DATE AND metres > 343.0 * time_delta) AS n_impossible,
    coalesce(sum(metres) FILTER (time_before::DATE = datetime::DATE AND metres <= 343.0 * time_delta), 0) AS metres,
    date_diff('second', min(datetime), max(datetime)) AS active_seconds
FROM moves
GROUP BY hash_number_a, datetime::DATE
