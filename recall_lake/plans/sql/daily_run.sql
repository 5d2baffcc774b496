WITH landed AS (
    SELECT 's3://recall-landing/bronze/food/2026/10/08/recalls_daily_20260924_20261007.json' AS source_key,
           row_number() OVER (ORDER BY recall_number, status NULLS FIRST, state NULLS FIRST, classification NULLS FIRST,
               recalling_firm NULLS FIRST, product_description NULLS FIRST, reason_for_recall NULLS FIRST,
               recall_initiation_date NULLS FIRST, report_date NULLS FIRST, center_classification_date NULLS FIRST,
               termination_date NULLS FIRST) - 1 AS source_pos, *
    FROM feed_records
    WHERE regexp_full_match(report_date, '[0-9]{8}')
      AND CAST(try_strptime(report_date, '%Y%m%d') AS DATE) BETWEEN DATE '2026-09-24' AND DATE '2026-10-07'
),
everything AS (SELECT * FROM recall_versions UNION ALL BY NAME SELECT * FROM landed),
-- include: current_state of everything
SELECT * FROM silver
UNION ALL BY NAME
SELECT * FROM stored_recalls WHERE recall_number NOT IN (SELECT recall_number FROM silver)
