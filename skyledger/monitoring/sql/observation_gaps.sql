-- The stretches of more than seven hours without an observation of a city.
SELECT
    city_name,
    gap_start,
    coalesce(following, TIMESTAMP '2025-07-03 12:30:00') AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds,
    greatest(date_diff('day', gap_start::DATE, gap_end::DATE) - 1, 0) AS empty_dates,
    following IS NULL AS is_open
FROM (
    SELECT *, lead(gap_start) OVER (PARTITION BY city_name ORDER BY gap_start) AS following
    FROM (SELECT DISTINCT city_name, make_timestamp(dt * 1000000) AS gap_start FROM current_weather)
)
WHERE gap_seconds > 7 * 3600
