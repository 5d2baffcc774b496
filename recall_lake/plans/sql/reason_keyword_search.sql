-- include: current_state
, m AS (
    SELECT *, coalesce(contains(lower(reason_for_recall), 'listeria'), false) AS r,
              coalesce(contains(lower(product_description), 'listeria'), false) AS p
    FROM silver
)
SELECT recall_number, report_date, recalling_firm, hazard_category,
       CASE WHEN r AND p THEN 'both' WHEN r THEN 'reason' ELSE 'product' END AS matched_in
FROM m WHERE r OR p
