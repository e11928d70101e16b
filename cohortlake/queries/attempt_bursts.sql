-- Runs of at least two attempts of a participant, each at most 30 minutes after the one before.
WITH attempts AS (
  SELECT DISTINCT ON (attempt_id) user_id, taken_at, attempt_id FROM test_records
  WHERE user_id IS NOT NULL AND taken_at IS NOT NULL
),
marked AS (
  SELECT *, coalesce(taken_at - lag(taken_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY taken_at, attempt_id)
),
numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY user_id ORDER BY taken_at, attempt_id) AS run FROM marked
)
SELECT user_id, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS attempts
FROM numbered GROUP BY user_id, run HAVING count(*) > 1
