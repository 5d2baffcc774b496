-- include: current_state
, typed AS (
    SELECT l.event_id, s.recalling_firm, s.classification,
           CASE WHEN s.report_date IS NOT NULL AND s.recall_initiation_date BETWEEN DATE '2004-01-01' AND DATE '2026-10-08'
                THEN CAST(date_diff('day', s.recall_initiation_date, s.report_date) AS INTEGER) END AS lag
    FROM latest l JOIN silver s USING (recall_number)
)
SELECT event_id, count(*) AS recalls,
       coalesce(list_sort(list_distinct(list(recalling_firm) FILTER (WHERE recalling_firm IS NOT NULL))), CAST([] AS VARCHAR[])) AS firms,
       coalesce(list_sort(list_distinct(list(classification) FILTER (WHERE classification IS NOT NULL))), CAST([] AS VARCHAR[])) AS classifications,
       min(lag) AS min_lag, max(lag) AS max_lag
FROM typed WHERE event_id IS NOT NULL GROUP BY event_id
