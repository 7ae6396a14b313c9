-- The raw observations without repeats.
-- uses: observations
SELECT DISTINCT * EXCLUDE (weather_date) FROM observations
