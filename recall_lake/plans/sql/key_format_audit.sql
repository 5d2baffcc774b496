-- include: current_state
, counted AS (SELECT recall_number, count(*) AS copies FROM copies GROUP BY ALL),
flagged AS (
    SELECT recall_number, copies,
           CASE WHEN recall_number = 'N/A' THEN 'placeholder'
                WHEN regexp_matches(recall_number, '^\s|\s$') THEN 'whitespace'
                WHEN regexp_matches(recall_number, '\p{Ll}') THEN 'lower_case' END AS problem
    FROM counted
)
SELECT recall_number, problem, copies,
       CASE WHEN problem <> 'placeholder' THEN upper(regexp_replace(recall_number, '^\s+|\s+$', '', 'g')) END AS normalized
FROM flagged WHERE problem IS NOT NULL
