-- Column positions, names, type names and nullability of the stored records.
SELECT CAST(ordinal_position AS INTEGER) AS position,
  column_name,
  CASE data_type
    WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    ELSE lower(data_type) END AS data_type,
  is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name = 'test_records'
