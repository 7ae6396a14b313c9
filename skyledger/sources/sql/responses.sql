-- The service's responses with plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(run_started_at)) AS run_started_at,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at
)
FROM api_responses
