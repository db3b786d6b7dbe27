-- Archived records that meet the whole record schema.
SELECT *, CAST(event_time AS DATE) AS event_day
FROM archived_records
WHERE patient_id IS NOT NULL
    AND device_id IS NOT NULL
    AND is_full
    AND heart_rate BETWEEN 30 AND 250
    AND activity IN ('rest', 'walking', 'running', 'sleeping')
    AND alert_type IN ('normal', 'low_alert', 'high_alert', 'critical_alert')
