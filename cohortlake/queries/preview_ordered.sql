-- The first ten cohort rows by user_id (NULL last), then attempt_id.
SELECT user_id, age, gender, degree_description, country, raw_score, grand_index
FROM cohort_snapshot
ORDER BY user_id ASC NULLS LAST, attempt_id ASC
LIMIT 10
