WITH in_folder AS (
    SELECT file_name, patient_id, device_id, timestamp_text, heart_rate, activity, alert_type
    FROM folder_records
),
in_archive AS (
    SELECT file_name, patient_id, device_id, timestamp_text, heart_rate, activity, alert_type
    FROM readings
),
findings AS (
    SELECT file_name, 'folder' AS kind FROM in_folder
    UNION ALL SELECT file_name, 'archive' FROM in_archive
    UNION ALL SELECT file_name, 'missing' FROM (FROM in_folder EXCEPT ALL FROM in_archive)
    UNION ALL SELECT file_name, 'surplus' FROM (FROM in_archive EXCEPT ALL FROM in_folder)
)
SELECT
    file_name,
    count(*) FILTER (kind = 'folder') AS folder_records,
    count(*) FILTER (kind = 'archive') AS archived_records,
    count(*) FILTER (kind = 'missing') AS missing_records,
    count(*) FILTER (kind = 'surplus') AS surplus_records,
    CASE
        WHEN missing_records + surplus_records = 0 THEN 'archived'
        WHEN archived_records = 0 THEN 'pending'
        ELSE 'differs'
    END AS status
FROM batch_files
LEFT JOIN findings USING (file_name)
WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
GROUP BY file_name
