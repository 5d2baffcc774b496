WITH copies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_key, source_pos) AS rn FROM recall_versions
    ) WHERE rn = 1
)
SELECT source_key, source_pos,
    CASE WHEN regexp_full_match(recall_initiation_date, '[0-9]{8}') AND substr(recall_initiation_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(recall_initiation_date, '%Y%m%d') AS DATE) END AS recall_initiation_date,
    CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND substr(report_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS report_date,
    CASE WHEN regexp_full_match(center_classification_date, '[0-9]{8}') AND substr(center_classification_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(center_classification_date, '%Y%m%d') AS DATE) END AS center_classification_date,
    CASE WHEN regexp_full_match(termination_date, '[0-9]{8}') AND substr(termination_date, 1, 4) <> '0000'
         THEN CAST(try_strptime(termination_date, '%Y%m%d') AS DATE) END AS termination_date
FROM copies
