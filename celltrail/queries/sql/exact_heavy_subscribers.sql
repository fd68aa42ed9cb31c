SELECT hash_number_a, count(*) AS n, sum(count(*)) OVER () AS total FROM call_records
WHERE hash_number_a IS NOT NULL GROUP BY hash_number_a QUALIFY n >= 0.002 * total
