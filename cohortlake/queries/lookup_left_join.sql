-- Every record, keyed by its int code, left-joined to the lookup's labels.
WITH keyed AS (
  SELECT CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level,
    user_id, age, gender, country, raw_score, grand_index, attempt_id, taken_at, received_at,
    form, duration_s, device, notes
  FROM test_records
)
SELECT k.*, d.description AS degree_description
FROM keyed k LEFT JOIN degree_codes d ON k.education_level = d.education_level
