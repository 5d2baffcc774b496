WITH d AS (
    SELECT source_key, written_at,
           CAST(strptime(regexp_extract(source_key, '/recalls_daily_[0-9]{8}_([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS window_end
    FROM bronze_batches
    WHERE ends_with(source_key, '.json') AND regexp_matches(source_key, '/recalls_daily_[0-9]{8}_[0-9]{8}\.json$')
)
SELECT source_key, window_end, timezone('UTC', written_at) AS written_at,
       (epoch_us(timezone('UTC', written_at)) - epoch_us(CAST(window_end + 1 AS TIMESTAMP))) / 3.6e9 AS latency_hours
FROM d
