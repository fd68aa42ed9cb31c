SELECT
    hour_start,
    epoch(hour_start)::BIGINT AS epoch_seconds,
    isodow(hour_start)::INT AS weekday,
    isoyear(hour_start)::INT AS iso_year,
    week(hour_start)::INT AS year_week,
    count(*) AS n_records,
    count(*) FILTER (is_in) AS n_in,
    count(*) FILTER (is_out) AS n_out,
    count(DISTINCT hash_number_a) AS n_subscribers
FROM (SELECT *, date_trunc('hour', datetime) AS hour_start FROM parsed WHERE datetime IS NOT NULL)
GROUP BY hour_start
