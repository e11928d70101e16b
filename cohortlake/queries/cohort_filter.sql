-- Records passing all five cohort conditions, unchanged.
SELECT * FROM test_records
WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
