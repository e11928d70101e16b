-- Each participant's raw score in the first and the last attempt, and the change.
WITH attempts AS (
  SELECT DISTINCT ON (attempt_id) * FROM test_records
  WHERE user_id IS NOT NULL AND taken_at IS NOT NULL AND isfinite(raw_score)
),
placed AS (
  SELECT user_id, raw_score, count(*) OVER (PARTITION BY user_id) AS attempts,
    row_number() OVER (PARTITION BY user_id ORDER BY taken_at, attempt_id) AS i
  FROM attempts
)
SELECT a.user_id, a.attempts, a.raw_score AS first_score, b.raw_score AS last_score,
  b.raw_score - a.raw_score AS gain
FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.i = 1 AND b.i = b.attempts
WHERE a.attempts > 1
