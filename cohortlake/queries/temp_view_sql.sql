-- A session view over all records reads back exactly the records.
SELECT * FROM test_records
