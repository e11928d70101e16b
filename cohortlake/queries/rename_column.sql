-- The lookup with its label column renamed.
SELECT education_level, description AS degree_description FROM degree_codes
