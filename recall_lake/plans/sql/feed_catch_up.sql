-- include: current_state,
published AS (
    SELECT * FROM feed_records WHERE recall_number <> 'N/A'
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY status DESC NULLS LAST, state DESC NULLS LAST,
        classification DESC NULLS LAST, recalling_firm DESC NULLS LAST, product_description DESC NULLS LAST,
        reason_for_recall DESC NULLS LAST, recall_initiation_date DESC NULLS LAST, report_date DESC NULLS LAST,
        center_classification_date DESC NULLS LAST, termination_date DESC NULLS LAST) = 1
)
SELECT 's3://recall-landing/bronze/food/2026/10/09/recalls_1405.json' AS object_key, recall_number, p.status, p.state,
       p.classification, p.recalling_firm, p.product_description, p.reason_for_recall, p.recall_initiation_date,
       p.report_date, p.center_classification_date, p.termination_date
FROM published p LEFT JOIN latest l USING (recall_number)
WHERE l.source_key IS NULL
   OR p.status IS DISTINCT FROM l.status OR p.state IS DISTINCT FROM l.state
   OR p.classification IS DISTINCT FROM l.classification OR p.recalling_firm IS DISTINCT FROM l.recalling_firm
   OR p.product_description IS DISTINCT FROM l.product_description OR p.reason_for_recall IS DISTINCT FROM l.reason_for_recall
   OR p.recall_initiation_date IS DISTINCT FROM l.recall_initiation_date OR p.report_date IS DISTINCT FROM l.report_date
   OR p.center_classification_date IS DISTINCT FROM l.center_classification_date
   OR p.termination_date IS DISTINCT FROM l.termination_date
