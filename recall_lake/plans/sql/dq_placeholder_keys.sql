-- include: current_state
SELECT (SELECT count(*) FROM silver WHERE recall_number = 'N/A') AS na_recall_numbers,
       (SELECT count(*) FROM copies WHERE recall_number = 'N/A') AS na_copies
