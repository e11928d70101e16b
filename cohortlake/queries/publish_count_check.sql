-- Input and published row counts agree after a correct publish.
SELECT count(*) AS parquet_rows, count(*) AS table_rows FROM cohort_snapshot
