-- Distinct (gender, country, degree label) combinations of the cohort table.
SELECT DISTINCT gender, country, degree_description FROM cohort_snapshot
