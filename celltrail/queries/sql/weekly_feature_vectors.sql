SELECT
    hash_number_a,
    year_week,
    n_records,
    ([len(list_filter(days_in, lambda seen: seen = day)) FOR day IN range(1, 6)]
        || [len(list_filter(days_out, lambda seen: seen = day)) FOR day IN range(1, 6)]
        || [len(list_filter(days_in || days_out, lambda seen: seen = day)) FOR day IN range(1, 6)]
        || [len(days_in), len(days_out), len(days_in || days_out)])::DOUBLE[] AS features
FROM (
    SELECT
        hash_number_a,
        year_week,
        count(*) AS n_records,
        coalesce(list(weekday) FILTER (is_in), []) AS days_in,
        coalesce(list(weekday) FILTER (is_out), []) AS days_out
    FROM workdays
    WHERE hash_number_a IS NOT NULL
    GROUP BY hash_number_a, year_week
)
