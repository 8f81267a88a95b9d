-- The exact part of the profile.
SELECT * EXCLUDE (distinct_values) FROM exact_column_profile
