-- The published table holds exactly its Parquet input.
SELECT * FROM cohort_snapshot
