-- include: current_state
, unnumbered AS (
    SELECT event_id, product_description, status, state, classification, recalling_firm, reason_for_recall,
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
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, product_description ORDER BY source_key DESC, source_pos DESC) AS rn
        FROM batch WHERE recall_number = 'N/A'
    ) WHERE rn = 1
),
named AS (
    SELECT recall_number, status, report_date, product_description FROM silver WHERE recall_number <> 'N/A'
    UNION ALL SELECT 'N/A', status, report_date, product_description FROM unnumbered
),
parts AS (
    SELECT recall_number, status, report_date,
           unnest(list_distinct(list_transform(regexp_split_to_array(product_description, '(?i)upc')[2:],
                  lambda part: regexp_extract(part, '^ *([0-9]{12})([^0-9]|$)', 1)))) AS upc
    FROM named
)
SELECT upc, count(*) AS recalls, list_sort(list(DISTINCT recall_number)) AS recall_numbers,
       count(*) FILTER (status = 'Ongoing') AS ongoing, max(report_date) AS latest_report
FROM parts WHERE upc <> '' GROUP BY upc
