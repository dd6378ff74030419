-- One row per behaviour event id.
SELECT DISTINCT * FROM behavior_events
