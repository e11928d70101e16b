-- Rows entering and passing each cohort condition in turn, and those lost to a NULL.
WITH tested AS (
  SELECT gender, age, country, education_level, raw_score,
    coalesce(gender = 'f', false) AS p1,
    p1 AND coalesce(age > 30, false) AS p2,
    p2 AND coalesce(country = 'US', false) AS p3,
    p3 AND coalesce(education_level > 6, false) AS p4,
    p4 AND coalesce(raw_score > 300, false) AS p5
  FROM test_records
)
SELECT 1 AS step, 'gender' AS column_name, count(*) AS rows_in, count_if(p1) AS rows_left, count_if(gender IS NULL) AS null_rows FROM tested
UNION ALL SELECT 2, 'age', count_if(p1), count_if(p2), count_if(p1 AND age IS NULL) FROM tested
UNION ALL SELECT 3, 'country', count_if(p2), count_if(p3), count_if(p2 AND country IS NULL) FROM tested
UNION ALL SELECT 4, 'education_level', count_if(p3), count_if(p4), count_if(p3 AND education_level IS NULL) FROM tested
UNION ALL SELECT 5, 'raw_score', count_if(p4), count_if(p5), count_if(p4 AND raw_score IS NULL) FROM tested
