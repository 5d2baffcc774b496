-- include: current_state
, spans AS (
    SELECT s.classification, s.termination_date IS NOT NULL AS has_ended,
           date_diff('day', s.report_date, coalesce(s.termination_date,
               CAST(strptime(regexp_extract(l.source_key, 'bronze/food/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE))) AS days
    FROM silver s JOIN latest l USING (recall_number)
    WHERE s.report_date IS NOT NULL AND (s.termination_date IS NOT NULL OR s.status IS DISTINCT FROM 'Terminated')
),
ends AS (
    SELECT classification, days, count(*) AS ended FROM spans WHERE has_ended AND days >= 0 GROUP BY ALL
),
risks AS (
    SELECT e.classification, e.days, count(*) AS at_risk, any_value(e.ended) AS ended
    FROM ends e JOIN spans s ON s.classification IS NOT DISTINCT FROM e.classification AND s.days >= e.days
    GROUP BY e.classification, e.days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY classification ORDER BY days) AS open_share FROM risks
