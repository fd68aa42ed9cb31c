SELECT
    hash_number_a,
    iso_year,
    year_week,
    [len(list_filter(days_in, lambda seen: seen = day)) FOR day IN range(1, 6)]::INT[] AS in_counts,
    [len(list_filter(days_out, lambda seen: seen = day)) FOR day IN range(1, 6)]::INT[] AS out_counts,
    last_delivery
FROM (
    SELECT
        hash_number_a,
        iso_year,
        year_week,
        coalesce(list(weekday) FILTER (is_in), []) AS days_in,
        coalesce(list(weekday) FILTER (is_out), []) AS days_out,
        max(delivered_at) AS last_delivery
    FROM all_workdays
    WHERE hash_number_a IS NOT NULL
    GROUP BY hash_number_a, iso_year, year_week
)
