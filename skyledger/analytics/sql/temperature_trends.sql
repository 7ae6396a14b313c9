-- Each city's daily mean with its change, seven-day mean and records.
-- uses: daily_means
SELECT
    city_name,
    weather_date,
    hundredths / 100 AS avg_temp_c,
    CASE
        WHEN lag(weather_date) OVER days = weather_date - 1
        THEN (hundredths - lag(hundredths) OVER days) / 100
    END AS change_c,
    count(*) OVER week AS week_days,
    round(sum(hundredths) OVER week / week_days) / 100 + 0 AS week_avg_c,
    (hundredths > max(hundredths) OVER earlier) IS TRUE AS is_record_high
FROM daily_means
WINDOW
    days AS (PARTITION BY city_name ORDER BY weather_date),
    week AS (days RANGE INTERVAL 6 DAYS PRECEDING),
    earlier AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
