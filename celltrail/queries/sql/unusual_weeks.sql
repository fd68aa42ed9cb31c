WITH weeks AS (
    SELECT
        * EXCLUDE (days_in, days_out),
        ([len(list_filter(days_in, lambda seen: seen = day)) FOR day IN range(1, 6)]
            || [len(list_filter(days_out, lambda seen: seen = day)) FOR day IN range(1, 6)]
            || [len(list_filter(days_in || days_out, lambda seen: seen = day)) FOR day IN range(1, 6)]
            || [len(days_in), len(days_out), len(days_in || days_out)])::DOUBLE[] AS features
    FROM (
        SELECT
            hash_number_a,
            iso_year,
            year_week,
            coalesce(list(weekday) FILTER (is_in), []) AS days_in,
            coalesce(list(weekday) FILTER (is_out), []) AS days_out
        FROM workdays
        WHERE hash_number_a IS NOT NULL
        GROUP BY hash_number_a, iso_year, year_week
    )
),
deviations AS (
    SELECT *, coalesce(pow(n - avg(n) OVER own, 2) / nullif(var_pop(n) OVER own, 0), 0) AS deviation
    FROM (SELECT *, unnest(features) AS n, generate_subscripts(features, 1) AS feature FROM weeks)
    WINDOW own AS (PARTITION BY hash_number_a, feature)
)
SELECT
    *,
    row_number() OVER (PARTITION BY hash_number_a ORDER BY round(score, 6) DESC, iso_year DESC, year_week DESC)
        <= count(*) OVER (PARTITION BY hash_number_a) // 10 AS is_outlier
FROM (SELECT hash_number_a, iso_year, year_week, sum(deviation) AS score FROM deviations GROUP BY ALL)
