-- The enriched cohort: US women over 30 with an education code above 6 and a
-- raw score above 300, gender recoded, code truncated to int, degree label joined.
WITH kept AS (
  SELECT * FROM test_records
  WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
),
shaped AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level,
    user_id, age,
    CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender,
    country, raw_score, grand_index, attempt_id, taken_at, received_at, form, duration_s, device, notes
  FROM kept
)
SELECT s.*, d.description AS degree_description
FROM shaped s LEFT JOIN degree_codes d ON s.education_level = d.education_level
