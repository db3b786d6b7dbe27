SELECT
    patient_id,
    device_id,
    timestamp_text,
    event_time,
    CASE
        WHEN timestamp_text IS NULL THEN 'missing'
        WHEN is_full THEN 'full'
        WHEN event_time IS NOT NULL THEN 'partial'
        ELSE 'unreadable'
    END AS time_quality
FROM archived_records
