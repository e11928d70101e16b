-- Records whose age is strictly above 30; NaN compares above every number.
SELECT * FROM test_records WHERE age > 30
