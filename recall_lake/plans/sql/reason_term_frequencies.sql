-- include: current_state
, t AS (
    SELECT recall_number, unnest(regexp_extract_all(lower(reason_for_recall), '[\p{L}\p{Nd}]+')) AS term
    FROM silver WHERE hazard_category = 'other' AND reason_for_recall IS NOT NULL
)
SELECT term, count(DISTINCT recall_number) AS recalls, count(*) AS occurrences FROM t GROUP BY term
