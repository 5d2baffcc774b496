-- include: current_state
, fields AS (
    SELECT 'recall_initiation_date' AS field, recall_initiation_date AS t FROM latest
    UNION ALL SELECT 'report_date', report_date FROM latest
    UNION ALL SELECT 'center_classification_date', center_classification_date FROM latest
    UNION ALL SELECT 'termination_date', termination_date FROM latest
),
parsed AS (
    SELECT field, t, CASE WHEN regexp_full_match(t, '[0-9]{8}') AND substr(t, 1, 4) <> '0000'
                          THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS d
    FROM fields
)
SELECT field,
       count(*) FILTER (WHERE t IS NULL) AS null_text,
       count(*) FILTER (WHERE t IS NOT NULL AND d IS NULL) AS unparseable,
       count(*) FILTER (WHERE d < DATE '2004-01-01') AS before_2004,
       count(*) FILTER (WHERE d > DATE '2026-10-08') AS after_as_of,
       count(*) FILTER (WHERE d BETWEEN DATE '2004-01-01' AND DATE '2026-10-08') AS valid
FROM parsed GROUP BY field
