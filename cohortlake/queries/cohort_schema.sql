-- Expected schema of the cohort result: int code first, record columns, label last.
SELECT * FROM (VALUES
  (1, 'education_level', 'int', true),
  (2, 'user_id', 'int', true),
  (3, 'age', 'double', true),
  (4, 'gender', 'string', true),
  (5, 'country', 'string', true),
  (6, 'raw_score', 'double', true),
  (7, 'grand_index', 'double', true),
  (8, 'attempt_id', 'bigint', true),
  (9, 'taken_at', 'timestamp', true),
  (10, 'received_at', 'timestamp', true),
  (11, 'form', 'string', true),
  (12, 'duration_s', 'int', true),
  (13, 'device', 'string', true),
  (14, 'notes', 'string', true),
  (15, 'degree_description', 'string', true)
) AS s(position, column_name, data_type, nullable)
