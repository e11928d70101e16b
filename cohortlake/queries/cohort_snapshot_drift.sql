-- Rows per (int code, degree label) in the published snapshot and in the
-- newly built cohort, side by side; NULL is a group of its own.
WITH kept AS (
  SELECT * FROM test_records
  WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
),
shaped AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level
  FROM kept
),
fresh AS (
  SELECT s.education_level, d.description AS degree_description, count(*) AS n
  FROM shaped s LEFT JOIN degree_codes d ON s.education_level = d.education_level
  GROUP BY 1, 2
),
published AS (
  SELECT education_level, degree_description, count(*) AS n
  FROM cohort_snapshot
  GROUP BY 1, 2
)
SELECT
  CASE WHEN f.n IS NOT NULL THEN f.education_level ELSE p.education_level END AS education_level,
  CASE WHEN f.n IS NOT NULL THEN f.degree_description ELSE p.degree_description END AS degree_description,
  coalesce(p.n, 0) AS snapshot_rows,
  coalesce(f.n, 0) AS cohort_rows,
  coalesce(f.n, 0) - coalesce(p.n, 0) AS change
FROM published p
FULL OUTER JOIN fresh f
  ON p.education_level IS NOT DISTINCT FROM f.education_level
 AND p.degree_description IS NOT DISTINCT FROM f.degree_description
