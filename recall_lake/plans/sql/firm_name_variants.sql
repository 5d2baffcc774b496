-- include: current_state
, n AS (
    SELECT recalling_firm, regexp_replace(lower(recalling_firm), '[^\p{L}\p{Nd}]', '', 'g') AS norm_key
    FROM silver WHERE recalling_firm IS NOT NULL
)
SELECT norm_key, list_sort(list_distinct(list(recalling_firm))) AS variants, count(*) AS recalls
FROM n WHERE norm_key <> '' GROUP BY norm_key HAVING count(DISTINCT recalling_firm) >= 2
