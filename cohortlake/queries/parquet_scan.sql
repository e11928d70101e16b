-- The stored records with their stored schema.
SELECT * FROM test_records
