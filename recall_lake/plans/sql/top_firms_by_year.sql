-- include: current_state
, counts AS (
    SELECT CAST(year(report_date) AS INTEGER) AS year, recalling_firm, count(*) AS recall_count FROM silver
    WHERE report_date IS NOT NULL AND recalling_firm IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY recall_count DESC, recalling_firm) AS INTEGER) AS rank FROM counts
)
SELECT year, rank, recalling_firm, recall_count FROM ranked WHERE rank <= 5
