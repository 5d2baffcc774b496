-- include: current_state
, ordered AS (
    SELECT *, row_number() OVER (PARTITION BY source_key, recall_number ORDER BY source_pos) AS k_first,
              row_number() OVER (PARTITION BY source_key, recall_number ORDER BY source_pos DESC) AS k_last,
              count(*) OVER (PARTITION BY source_key, recall_number) AS positions
    FROM copies WHERE recall_number <> 'N/A'
)
SELECT f.source_key, f.recall_number, f.positions, f.source_pos AS first_pos, l.source_pos AS last_pos,
       (f.status IS DISTINCT FROM l.status OR f.state IS DISTINCT FROM l.state
        OR f.classification IS DISTINCT FROM l.classification OR f.recalling_firm IS DISTINCT FROM l.recalling_firm
        OR f.product_description IS DISTINCT FROM l.product_description OR f.reason_for_recall IS DISTINCT FROM l.reason_for_recall
        OR f.recall_initiation_date IS DISTINCT FROM l.recall_initiation_date OR f.report_date IS DISTINCT FROM l.report_date
        OR f.center_classification_date IS DISTINCT FROM l.center_classification_date
        OR f.termination_date IS DISTINCT FROM l.termination_date) AS differs
FROM ordered f JOIN ordered l ON f.source_key = l.source_key AND f.recall_number = l.recall_number
WHERE f.k_first = 1 AND l.k_last = 1 AND f.positions > 1
