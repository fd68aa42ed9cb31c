SELECT
    hash_number_a,
    iso_year,
    year_week,
    count(*) FILTER (weekday = 1 AND is_in)::INT AS "1_in",
    count(*) FILTER (weekday = 2 AND is_in)::INT AS "2_in",
    count(*) FILTER (weekday = 3 AND is_in)::INT AS "3_in",
    count(*) FILTER (weekday = 4 AND is_in)::INT AS "4_in",
    count(*) FILTER (weekday = 5 AND is_in)::INT AS "5_in",
    count(*) FILTER (weekday = 1 AND is_out)::INT AS "1_out",
    count(*) FILTER (weekday = 2 AND is_out)::INT AS "2_out",
    count(*) FILTER (weekday = 3 AND is_out)::INT AS "3_out",
    count(*) FILTER (weekday = 4 AND is_out)::INT AS "4_out",
    count(*) FILTER (weekday = 5 AND is_out)::INT AS "5_out",
    "1_in" + "1_out" AS "1_total",
    "2_in" + "2_out" AS "2_total",
    "3_in" + "3_out" AS "3_total",
    "4_in" + "4_out" AS "4_total",
    "5_in" + "5_out" AS "5_total",
    "1_in" + "2_in" + "3_in" + "4_in" + "5_in" AS in_total,
    "1_out" + "2_out" + "3_out" + "4_out" + "5_out" AS out_total,
    in_total + out_total AS total
FROM workdays
WHERE hash_number_a IS NOT NULL
GROUP BY hash_number_a, iso_year, year_week
