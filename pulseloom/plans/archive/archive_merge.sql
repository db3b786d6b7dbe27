SELECT
    CAST(landed_at AS DATE) AS landed_day,
    count(*) AS row_count,
    count(*) FILTER (is_added) AS added_rows,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT patient_id) AS patient_count,
    CAST(coalesce(sum(heart_rate), 0) AS BIGINT) AS heart_rate_sum
FROM (
    SELECT landed_at, file_name, patient_id, heart_rate, false AS is_added FROM archived_records
    UNION ALL
    SELECT landed_at, file_name, patient_id, heart_rate, true
    FROM folder_records
    WHERE is_visible AND file_name NOT IN (SELECT file_name FROM readings)
)
GROUP BY landed_day
