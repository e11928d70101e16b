-- Every cohort row reduced to the seven preview columns.
SELECT user_id, age, gender, degree_description, country, raw_score, grand_index
FROM cohort_snapshot
