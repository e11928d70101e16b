-- Percentile rank of each raw score among attempts of the same ten-year age group.
WITH attempts AS (SELECT DISTINCT ON (attempt_id) * FROM test_records),
counted AS (
  SELECT floor(age / 10) * 10 AS age_from, raw_score, count(*) AS attempts
  FROM attempts WHERE isfinite(age) AND isfinite(raw_score) GROUP BY 1, 2
)
SELECT a.age_from, a.raw_score, a.attempts,
  100.0::DOUBLE * (coalesce(sum(b.attempts) FILTER (b.raw_score < a.raw_score), 0)::DOUBLE + a.attempts::DOUBLE / 2)
    / sum(b.attempts)::DOUBLE AS percentile
FROM counted a JOIN counted b ON a.age_from = b.age_from
GROUP BY a.age_from, a.raw_score, a.attempts
