SELECT hash_number_a, year_week, [
    map_from_entries(coalesce(list((weekday::VARCHAR, n_in) ORDER BY weekday) FILTER (n_in > 0), [])),
    map_from_entries(coalesce(list((weekday::VARCHAR, n_out) ORDER BY weekday) FILTER (n_out > 0), []))
] AS week_activity
FROM (
    SELECT hash_number_a, year_week, weekday, sum(is_in::INT)::INT AS n_in, sum(is_out::INT)::INT AS n_out
    FROM workdays
    GROUP BY ALL
)
GROUP BY hash_number_a, year_week
