WITH vocabulary AS (
    SELECT coalesce(list(app_name ORDER BY n_users DESC, app_name)[:50], []) AS apps
    FROM (SELECT app_name, count(*) AS n_users FROM active_usage GROUP BY ALL)
),
devices AS (
    SELECT hash_number_a, list(app_name) AS used, count(app_name) AS n_terms, (SELECT apps FROM vocabulary) AS apps
    FROM logs SEMI JOIN active USING (hash_number_a)
    GROUP BY hash_number_a
)
SELECT hash_number_a, features, (n_terms - coalesce(list_sum(features), 0))::BIGINT AS n_other
FROM (SELECT *, [len(list_filter(used, lambda name: name = app)) FOR app IN apps]::DOUBLE[] AS features FROM devices)
