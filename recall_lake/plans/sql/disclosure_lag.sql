-- include: current_state
SELECT * FROM lags
