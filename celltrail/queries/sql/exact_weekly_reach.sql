WITH seen AS (
    SELECT hash_tariff, datetime::DATE AS day, hash_number_a, count(*) AS n FROM parsed
    WHERE hash_number_a IS NOT NULL AND hash_tariff IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
)
SELECT days.*, count(DISTINCT hash_number_a)
FROM (SELECT hash_tariff, day, sum(n) FROM seen GROUP BY ALL) days
JOIN seen ON seen.hash_tariff = days.hash_tariff AND days.day - seen.day BETWEEN 0 AND 6
GROUP BY ALL
