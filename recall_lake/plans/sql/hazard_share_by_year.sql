-- include: current_state
, cells AS (
    SELECT CAST(year(report_date) AS INTEGER) AS year, hazard_category, count(*) AS recalls FROM silver
    WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT year, hazard_category, recalls, CAST(sum(recalls) OVER (PARTITION BY year) AS BIGINT) AS year_total,
       recalls / sum(recalls) OVER (PARTITION BY year) AS share
FROM cells
