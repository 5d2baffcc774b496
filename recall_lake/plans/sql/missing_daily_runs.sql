WITH daily AS (
    SELECT split_part(source_key, '/bronze/food/', 1) AS landing,
           CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS day
    FROM bronze_batches
    WHERE ends_with(source_key, '.json') AND byte_length > 0
      AND starts_with(regexp_extract(source_key, '/recalls_([^/]*)\.json$', 1), 'daily_')
),
spans AS (SELECT landing, min(day) AS lo, max(day) AS hi FROM daily GROUP BY landing),
calendar AS (
    SELECT landing, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT c.landing, c.day FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.landing = c.landing AND d.day = c.day)
