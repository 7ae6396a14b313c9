-- Per tenth of forecast probability, how often it was wet.
-- uses: verified_rain
SELECT
    least(floor(pop::VARCHAR::DECIMAL(30, 20) * 10), 9)::BIGINT AS pop_bin,
    count(*) AS pairs,
    count(*) FILTER (was_wet) AS wet_pairs,
    avg(pop) AS mean_pop,
    wet_pairs / pairs AS wet_share,
    avg((pop - was_wet::INT) ** 2) AS brier_score
FROM verified_rain
WHERE was_wet IS NOT NULL
GROUP BY pop_bin
