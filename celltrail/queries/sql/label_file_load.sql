SELECT hash_number_a, label, n_lines, coalesce(n_records, 0) AS n_records
FROM (SELECT hash_number_a, count(*) AS n_lines FROM good_label_lines GROUP BY ALL)
LEFT JOIN labelled USING (hash_number_a)
LEFT JOIN (SELECT hash_number_a, count(*) AS n_records FROM call_records GROUP BY ALL) USING (hash_number_a)
