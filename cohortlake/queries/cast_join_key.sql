-- Stored education code beside its int join key (NULL where it cannot convert).
SELECT attempt_id, education_level AS source_level,
  CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level
FROM test_records
