-- Every record with gender recoded and education_level as its truncated int code.
SELECT user_id, age,
  CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender,
  CASE WHEN isnan(education_level) OR isinf(education_level)
            OR trunc(education_level) < -2147483648 OR trunc(education_level) > 2147483647
       THEN NULL ELSE CAST(trunc(education_level) AS INTEGER) END AS education_level,
  country, raw_score, grand_index, attempt_id, taken_at, received_at, form, duration_s, device, notes
FROM test_records
