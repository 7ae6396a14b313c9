-- The model rows that fail a not-null test.
-- uses: null_checks
SELECT model, column_name, city_name, row_time
FROM null_checks
WHERE is_null
