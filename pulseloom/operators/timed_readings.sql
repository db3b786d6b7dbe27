-- Archived records that have an event time, valid or not.
SELECT * FROM archived_records WHERE event_time IS NOT NULL
