-- include: current_state
-- include: snapshot_state
SELECT * FROM old_silver
