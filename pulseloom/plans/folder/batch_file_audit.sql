SELECT
    file_name,
    NOT (starts_with(file_name, '.') OR starts_with(file_name, '_')) AS is_visible,
    size_bytes,
    count(line) AS record_count,
    count(*) FILTER (NOT is_object) AS unreadable_count,
    count(*) FILTER (
        patient_id IS NOT NULL
        AND device_id IS NOT NULL
        AND event_time IS NOT NULL
        AND regexp_matches(timestamp_text, 'T.*[Z+-]')
        AND heart_rate BETWEEN 30 AND 250
        AND activity IN ('rest', 'walking', 'running', 'sleeping')
        AND alert_type IN ('normal', 'low_alert', 'high_alert', 'critical_alert')
    ) AS valid_count,
    count(*) FILTER (alert_type IN ('low_alert', 'high_alert', 'critical_alert')) AS alert_count,
    min(event_time) AS first_event,
    max(event_time) AS last_event
FROM (SELECT file_name, strlen(ndjson) AS size_bytes FROM batch_files)
LEFT JOIN folder_records USING (file_name)
GROUP BY file_name, size_bytes
