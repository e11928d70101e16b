-- Test attempts held by more than one row, with their number of copies.
SELECT attempt_id, count(*) AS copies
FROM test_records
GROUP BY attempt_id
HAVING count(*) > 1
