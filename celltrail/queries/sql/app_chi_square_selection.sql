WITH examples AS (SELECT * FROM labelled SEMI JOIN active USING (hash_number_a)),
tallies AS (
    SELECT
        app_name,
        count(*) FILTER (label = 1)::DOUBLE AS a,
        count(*) FILTER (label = 0)::DOUBLE AS b,
        (SELECT count(*) FROM examples WHERE label = 1) - a AS c,
        (SELECT count(*) FROM examples WHERE label = 0) - b AS d
    FROM active_usage JOIN examples USING (hash_number_a)
    GROUP BY app_name
),
rated AS (
    SELECT
        app_name, a::BIGINT AS n_positive, b::BIGINT AS n_negative,
        coalesce((a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0), 0)
            AS chi_square
    FROM tallies
)
SELECT (row_number() OVER (ORDER BY round(chi_square, 6) DESC, app_name))::INT AS feature_no, *
FROM rated
QUALIFY feature_no <= 50
