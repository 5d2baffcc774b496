SELECT CAST(y AS INTEGER) AS year FROM range(2004, 2027) t(y)
WHERE NOT EXISTS (
    SELECT 1 FROM bronze_batches b WHERE ends_with(b.source_key, '/recalls_' || CAST(y AS VARCHAR) || '_full.json')
)
