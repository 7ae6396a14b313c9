-- The city days that reach 35 degrees, spikes aside.
-- uses: observations
SELECT city_name, weather_date, max("temp") AS peak
FROM observations
WHERE "temp" <= 55
GROUP BY ALL
HAVING peak >= 35
