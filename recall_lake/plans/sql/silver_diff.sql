-- include: current_state
-- include: snapshot_state
, j AS (
    SELECT coalesce(n.recall_number, o.recall_number) AS recall_number,
           CASE WHEN o.recall_number IS NULL THEN 'inserted' WHEN n.recall_number IS NULL THEN 'removed' ELSE 'updated' END AS change,
           list_filter([
               CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
               CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END,
               CASE WHEN o.classification IS DISTINCT FROM n.classification THEN 'classification' END,
               CASE WHEN o.recalling_firm IS DISTINCT FROM n.recalling_firm THEN 'recalling_firm' END,
               CASE WHEN o.product_description IS DISTINCT FROM n.product_description THEN 'product_description' END,
               CASE WHEN o.reason_for_recall IS DISTINCT FROM n.reason_for_recall THEN 'reason_for_recall' END,
               CASE WHEN o.recall_initiation_date IS DISTINCT FROM n.recall_initiation_date THEN 'recall_initiation_date' END,
               CASE WHEN o.report_date IS DISTINCT FROM n.report_date THEN 'report_date' END,
               CASE WHEN o.center_classification_date IS DISTINCT FROM n.center_classification_date THEN 'center_classification_date' END,
               CASE WHEN o.termination_date IS DISTINCT FROM n.termination_date THEN 'termination_date' END,
               CASE WHEN o.hazard_category IS DISTINCT FROM n.hazard_category THEN 'hazard_category' END
           ], lambda x: x IS NOT NULL) AS diff
    FROM old_silver o FULL OUTER JOIN silver n ON o.recall_number = n.recall_number
)
SELECT recall_number, change, CASE WHEN change = 'updated' THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j WHERE change <> 'updated' OR len(diff) > 0
