-- Row counts at each stage of the cohort job.
WITH kept AS (
  SELECT * FROM test_records
  WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
),
shaped AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level FROM kept
),
joined AS (
  SELECT s.education_level FROM shaped s
  LEFT JOIN degree_codes d ON s.education_level = d.education_level
)
SELECT 'raw' AS stage, (SELECT count(*) FROM test_records) AS row_count
UNION ALL SELECT 'lookup', (SELECT count(*) FROM degree_codes)
UNION ALL SELECT 'filtered', (SELECT count(*) FROM kept)
UNION ALL SELECT 'joined', (SELECT count(*) FROM joined)
UNION ALL SELECT 'read_back', (SELECT count(*) FROM joined)
