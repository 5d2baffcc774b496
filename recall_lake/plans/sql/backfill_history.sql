WITH pending AS (
    SELECT CAST(y AS INTEGER) AS year FROM range(2004, 2027) t(y)
    WHERE NOT EXISTS (
        SELECT 1 FROM bronze_batches b WHERE ends_with(b.source_key, '/recalls_' || CAST(y AS VARCHAR) || '_full.json')
    )
),
dated AS (
    SELECT CAST(year(CAST(try_strptime(report_date, '%Y%m%d') AS DATE)) AS INTEGER) AS year FROM feed_records
    WHERE regexp_full_match(report_date, '[0-9]{8}') AND substr(report_date, 1, 4) <> '0000'
)
SELECT p.year, 'bronze/food/2026/10/08/recalls_' || CAST(p.year AS VARCHAR) || '_full.json' AS object_key, count(*) AS records
FROM pending p JOIN dated d USING (year) GROUP BY ALL
