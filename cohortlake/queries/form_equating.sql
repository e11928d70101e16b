-- The form A score that ranks as high as each raw score of every form.
WITH attempts AS (
  SELECT DISTINCT ON (attempt_id) form, raw_score FROM test_records
),
counted AS (
  SELECT form, raw_score, count(*) AS attempts FROM attempts
  WHERE form IS NOT NULL AND isfinite(raw_score) GROUP BY ALL
),
ranked AS (
  SELECT *, (2 * sum(attempts) OVER (PARTITION BY form ORDER BY raw_score) - attempts)
    / (2 * sum(attempts) OVER (PARTITION BY form)) AS r
  FROM counted
),
base AS (SELECT raw_score AS s, r FROM ranked WHERE form = 'A'),
matched AS (
  SELECT q.*,
    (SELECT max(r) FROM base b WHERE b.r <= q.r) AS r0, (SELECT max(s) FROM base b WHERE b.r <= q.r) AS s0,
    (SELECT min(r) FROM base b WHERE b.r >= q.r) AS r1, (SELECT min(s) FROM base b WHERE b.r >= q.r) AS s1
  FROM ranked q
)
SELECT form, raw_score, attempts,
  CASE WHEN s0 IS NULL THEN s1 WHEN s1 IS NULL OR s0 = s1 THEN s0
    ELSE s0 + (s1 - s0) * (r - r0) / (r1 - r0) END AS base_score
FROM matched
