SELECT *, n_uses * ln(((SELECT count(*) FROM active) + 1) / (n_users + 1)) AS tf_idf
FROM (SELECT *, count(*) OVER (PARTITION BY app_name) AS n_users FROM active_usage)
