-- Stored gender beside its readable label.
SELECT attempt_id, gender AS source_gender,
  CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender
FROM test_records
