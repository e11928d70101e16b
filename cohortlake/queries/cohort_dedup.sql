-- The cohort with one row per attempt and one label per education code.
WITH kept AS (
  SELECT DISTINCT ON (attempt_id) * FROM test_records
  WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
),
labels AS (SELECT education_level, min(description) AS description FROM degree_codes GROUP BY 1),
shaped AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level,
    user_id, age, 'Female' AS gender,
    country, raw_score, grand_index, attempt_id, taken_at, received_at, form, duration_s, device, notes
  FROM kept
)
SELECT s.*, l.description AS degree_description
FROM shaped s LEFT JOIN labels l ON s.education_level = l.education_level
