SELECT
    coalesce(patients.patient_id, sent.patient_id) AS patient_id,
    CASE
        WHEN patients.patient_id IS NULL THEN 'unknown_sender'
        WHEN sent.patient_id IS NULL THEN 'silent'
        ELSE 'monitored'
    END AS coverage,
    count(sent.patient_id) AS reading_count,
    count(DISTINCT sent.device_id) AS device_count,
    count(DISTINCT CAST(landed_at AS DATE)) AS active_days,
    max(landed_at) AS last_landed_at,
    CASE
        WHEN patients.device_id IS NOT NULL
        THEN count(*) FILTER (sent.device_id <> patients.device_id)
    END AS other_device_rows
FROM patients
FULL JOIN (SELECT * FROM archived_records WHERE patient_id IS NOT NULL) AS sent
    ON sent.patient_id = patients.patient_id
GROUP BY patients.patient_id, patients.device_id, sent.patient_id
