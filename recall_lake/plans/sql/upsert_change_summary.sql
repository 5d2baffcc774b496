-- include: current_state
SELECT
    count(*) FILTER (WHERE t.recall_number IS NOT NULL AND s.recall_number IS NOT NULL) AS matched,
    count(*) FILTER (WHERE t.recall_number IS NULL) AS inserted,
    count(*) FILTER (WHERE s.recall_number IS NULL) AS untouched,
    count(*) FILTER (WHERE t.recall_number IS NOT NULL AND s.recall_number IS NOT NULL AND (
        t.status IS DISTINCT FROM s.status OR t.state IS DISTINCT FROM s.state
        OR t.classification IS DISTINCT FROM s.classification OR t.recalling_firm IS DISTINCT FROM s.recalling_firm
        OR t.product_description IS DISTINCT FROM s.product_description OR t.reason_for_recall IS DISTINCT FROM s.reason_for_recall
        OR t.recall_initiation_date IS DISTINCT FROM s.recall_initiation_date OR t.report_date IS DISTINCT FROM s.report_date
        OR t.center_classification_date IS DISTINCT FROM s.center_classification_date
        OR t.termination_date IS DISTINCT FROM s.termination_date OR t.hazard_category IS DISTINCT FROM s.hazard_category)) AS changed
FROM stored_recalls t FULL OUTER JOIN silver s ON t.recall_number = s.recall_number
