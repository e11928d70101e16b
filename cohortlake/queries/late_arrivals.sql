-- Rows per UTC test date, how many were stored more than 24 hours after the
-- test was taken, and the longest delay in days.  Rows with no test time form
-- the NULL date.
SELECT
  CAST(DATE '1970-01-01' + CAST(floor(epoch_us(taken_at) / 86400000000) AS INTEGER) AS DATE) AS taken_date,
  count(*) AS row_count,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(taken_at) > 86400000000) AS BIGINT) AS late_rows,
  max((epoch_us(received_at) - epoch_us(taken_at)) / 86400000000.0) AS max_delay_days
FROM test_records
GROUP BY 1
