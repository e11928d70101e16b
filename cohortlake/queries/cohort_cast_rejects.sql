-- Cohort rows whose stored code passes the filter but has no int key.
SELECT attempt_id, user_id, education_level
FROM test_records
WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
  AND (isnan(education_level) OR isinf(education_level)
       OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647)
