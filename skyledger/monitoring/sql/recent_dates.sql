-- The week up to the default clock, and which of its dates the health check covers.
SELECT day::DATE AS day, day >= DATE '2025-07-01' AS is_checked
FROM generate_series(DATE '2025-06-27', DATE '2025-07-03', INTERVAL 1 DAY) AS days (day)
