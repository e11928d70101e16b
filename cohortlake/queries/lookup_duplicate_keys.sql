-- Lookup codes held by two or more rows.
SELECT education_level, count(*) AS copies
FROM degree_codes
GROUP BY education_level
HAVING count(*) > 1
