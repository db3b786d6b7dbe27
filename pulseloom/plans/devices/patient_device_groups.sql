WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT patient_id, device_id
    FROM readings
    WHERE patient_id IS NOT NULL AND device_id IS NOT NULL
),
reached AS (
    SELECT patient_id, patient_id AS origin FROM links
    UNION
    SELECT other.patient_id, origin
    FROM reached
    JOIN links AS own USING (patient_id)
    JOIN links AS other ON other.device_id = own.device_id
    WHERE other.patient_id > origin
),
members AS (
    SELECT patient_id, min(origin) AS group_id FROM reached GROUP BY patient_id
),
sizes AS (
    SELECT
        group_id,
        count(DISTINCT patient_id) AS patient_count,
        count(DISTINCT device_id) AS device_count
    FROM members
    JOIN links USING (patient_id)
    GROUP BY group_id
)
SELECT patient_id, group_id, patient_count, device_count FROM members JOIN sizes USING (group_id)
