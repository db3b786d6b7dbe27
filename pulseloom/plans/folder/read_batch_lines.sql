SELECT
    file_name,
    line_no,
    patient_id,
    device_id,
    timestamp_text,
    heart_rate,
    activity,
    alert_type,
    CASE WHEN NOT is_object OR (heart_rate_text IS NOT NULL AND heart_rate IS NULL) THEN line END
        AS corrupt_line
FROM folder_records
WHERE is_visible
