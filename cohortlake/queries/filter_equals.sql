-- Records whose gender is exactly 'f'.
SELECT * FROM test_records WHERE gender = 'f'
