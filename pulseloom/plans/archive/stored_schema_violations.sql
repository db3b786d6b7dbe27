WITH verdicts AS (
    -- Per field: null if the value is missing, otherwise whether it is good.
    SELECT
        CAST(landed_at AS DATE) AS landed_day,
        [
            CASE WHEN patient_id IS NOT NULL THEN true END,
            CASE WHEN device_id IS NOT NULL THEN true END,
            CASE WHEN timestamp_text IS NOT NULL THEN is_full END,
            heart_rate BETWEEN 30 AND 250,
            activity IN ('rest', 'walking', 'running', 'sleeping'),
            alert_type IN ('normal', 'low_alert', 'high_alert', 'critical_alert')
        ] AS fields
    FROM archived_records
),
checks AS (
    SELECT
        landed_day,
        unnest(
            ['patient_id', 'device_id', 'timestamp', 'heart_rate', 'activity', 'alert_type', 'any']
        ) AS field_name,
        unnest(fields || [CASE WHEN list_count(fields) = 6 THEN list_bool_and(fields) END])
            AS is_good
    FROM verdicts
)
SELECT
    landed_day,
    field_name,
    count(*) AS checked_rows,
    count(*) FILTER (is_good IS NULL) AS missing_rows,
    count(*) FILTER (NOT is_good) AS bad_rows,
    count(*) FILTER (is_good) / count(*) AS pass_share
FROM checks
GROUP BY landed_day, field_name
