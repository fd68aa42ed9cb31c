WITH contacts AS (
    SELECT hash_number_a, hash_number_b, count(*) AS n, bool_or(is_in) AND bool_or(is_out) AS is_two_way
    FROM parsed
    WHERE hash_number_a <> hash_number_b
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT least(hash_number_a, hash_number_b) AS one, greatest(hash_number_a, hash_number_b) AS other
    FROM contacts
),
linked AS (
    SELECT x.hash_number_a, count(*) AS pairs
    FROM contacts x
    JOIN links ON x.hash_number_b = one
    JOIN contacts y ON y.hash_number_a = x.hash_number_a AND y.hash_number_b = other
    GROUP BY ALL
)
SELECT
    hash_number_a,
    count(*) AS n_contacts,
    count(*) FILTER (is_two_way) AS n_two_way,
    max(n) / sum(n) AS top_share,
    coalesce(max(pairs), 0) AS n_linked_pairs,
    n_linked_pairs / nullif(n_contacts * (n_contacts - 1) / 2, 0) AS cohesion
FROM contacts
LEFT JOIN linked USING (hash_number_a)
GROUP BY hash_number_a
