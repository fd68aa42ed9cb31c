SELECT
    hash_number_a,
    year_week,
    nullif(count(*) FILTER (weekday = 1 AND is_in), 0)::INT AS "1_in",
    nullif(count(*) FILTER (weekday = 2 AND is_in), 0)::INT AS "2_in",
    nullif(count(*) FILTER (weekday = 3 AND is_in), 0)::INT AS "3_in",
    nullif(count(*) FILTER (weekday = 4 AND is_in), 0)::INT AS "4_in",
    nullif(count(*) FILTER (weekday = 5 AND is_in), 0)::INT AS "5_in",
    nullif(count(*) FILTER (weekday = 1 AND is_out), 0)::INT AS "1_out",
    nullif(count(*) FILTER (weekday = 2 AND is_out), 0)::INT AS "2_out",
    nullif(count(*) FILTER (weekday = 3 AND is_out), 0)::INT AS "3_out",
    nullif(count(*) FILTER (weekday = 4 AND is_out), 0)::INT AS "4_out",
    nullif(count(*) FILTER (weekday = 5 AND is_out), 0)::INT AS "5_out",
    "1_in" + "1_out" AS "1_total",
    "2_in" + "2_out" AS "2_total",
    "3_in" + "3_out" AS "3_total",
    "4_in" + "4_out" AS "4_total",
    "5_in" + "5_out" AS "5_total",
    "1_in" + "2_in" + "3_in" + "4_in" + "5_in" AS in_total,
    "1_out" + "2_out" + "3_out" + "4_out" + "5_out" AS out_total,
    in_total + out_total AS total
FROM workdays
GROUP BY hash_number_a, year_week
