-- Cohort rows per (int code, degree label); NULL forms its own group.
WITH kept AS (
  SELECT * FROM test_records
  WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
),
shaped AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level FROM kept
)
SELECT s.education_level, d.description AS degree_description, count(*) AS row_count
FROM shaped s LEFT JOIN degree_codes d ON s.education_level = d.education_level
GROUP BY s.education_level, d.description
