WITH batch AS (
    SELECT * FROM recall_versions WHERE ends_with(source_key, '.json')
),
copies AS (
    SELECT * EXCLUDE (rn_copy) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_key, source_pos) AS rn_copy FROM batch
    ) WHERE rn_copy = 1
),
latest AS (
    SELECT * EXCLUDE (rn_latest) FROM (
        SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY source_key DESC, source_pos DESC) AS rn_latest
        FROM batch
    ) WHERE rn_latest = 1
),
silver AS (
    SELECT
        recall_number, status, state, classification, recalling_firm, product_description, reason_for_recall,
        CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') AND substr(recall_initiation_date, 1, 4) <> '0000'
             THEN CAST(try_strptime(recall_initiation_date, '%Y%m%d') AS DATE) END AS recall_initiation_date,
        CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND substr(report_date, 1, 4) <> '0000'
             THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS report_date,
        CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') AND substr(center_classification_date, 1, 4) <> '0000'
             THEN CAST(try_strptime(center_classification_date, '%Y%m%d') AS DATE) END AS center_classification_date,
        CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') AND substr(termination_date, 1, 4) <> '0000'
             THEN CAST(try_strptime(termination_date, '%Y%m%d') AS DATE) END AS termination_date,
        CASE
            WHEN contains(lower(reason_for_recall), 'undeclared') OR contains(lower(reason_for_recall), 'does not declare')
              OR contains(lower(reason_for_recall), 'do not declare') OR contains(lower(reason_for_recall), 'not declared')
              OR contains(lower(reason_for_recall), 'does not list') THEN 'allergen'
            WHEN contains(lower(reason_for_recall), 'salmonella') OR contains(lower(reason_for_recall), 'listeria')
              OR contains(lower(reason_for_recall), 'botulinum') OR contains(lower(reason_for_recall), 'e. coli')
              OR contains(lower(reason_for_recall), 'cyclospora') OR contains(lower(reason_for_recall), 'patulin')
              OR contains(lower(reason_for_recall), 'giardia') OR contains(lower(reason_for_recall), 'norovirus') THEN 'pathogen'
            WHEN contains(lower(reason_for_recall), 'foreign object') OR contains(lower(reason_for_recall), 'foreign material')
              OR contains(lower(reason_for_recall), 'metal') OR contains(lower(reason_for_recall), 'plastic')
              OR contains(lower(reason_for_recall), 'glass') THEN 'foreign_material'
            ELSE 'other'
        END AS hazard_category
    FROM latest
),
lags AS (
    SELECT recall_number, recalling_firm, classification, recall_initiation_date, report_date,
           CAST(date_diff('day', recall_initiation_date, report_date) AS INTEGER) AS lag_days
    FROM silver
    WHERE report_date IS NOT NULL AND recall_initiation_date IS NOT NULL
      AND recall_initiation_date BETWEEN DATE '2004-01-01' AND DATE '2026-10-08'
)
