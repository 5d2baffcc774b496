SELECT source_key,
       CAST(strptime(regexp_extract(source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS ingest_date,
       regexp_extract(source_key, '/recalls_([^/]*)\.json$', 1) AS batch_label,
       byte_length
FROM bronze_batches WHERE ends_with(source_key, '.json')
