-- Every post with its fields and the reasons to reject it, which are empty for a valid post.
WITH objects AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM device_posts
),
fields AS (
    SELECT
        *,
        json_extract_string(body, 'patient_id') AS patient_id,
        json_extract_string(body, 'device_id') AS device_id,
        json_extract_string(body, 'timestamp') AS timestamp_text,
        json_extract_string(body, 'heart_rate') AS heart_rate_text,
        json_extract_string(body, 'activity') AS activity,
        json_extract_string(body, 'alert_type') AS own_alert_type,
        CASE WHEN json_type(body, 'heart_rate') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(heart_rate_text AS INTEGER) END AS heart_rate,
        CASE WHEN timestamp_text NOT LIKE '0000%' AND regexp_full_match(timestamp_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
            THEN make_timestamp(epoch_us(TRY_CAST(timestamp_text AS TIMESTAMPTZ))) END AS event_time
    FROM objects
)
SELECT *, CASE WHEN body IS NULL THEN 'not_json_object' ELSE concat_ws(',',
    CASE WHEN patient_id IS NULL THEN 'missing_patient_id'
        WHEN json_type(body, 'patient_id') <> 'VARCHAR' THEN 'bad_patient_id' END,
    CASE WHEN device_id IS NULL THEN 'missing_device_id'
        WHEN json_type(body, 'device_id') <> 'VARCHAR' THEN 'bad_device_id' END,
    CASE WHEN timestamp_text IS NULL THEN 'missing_timestamp'
        WHEN event_time IS NULL THEN 'bad_timestamp' END,
    CASE WHEN heart_rate_text IS NULL THEN 'missing_heart_rate'
        WHEN heart_rate IS NULL OR heart_rate NOT BETWEEN 30 AND 250 THEN 'bad_heart_rate' END,
    CASE WHEN activity IS NULL THEN 'missing_activity'
        WHEN activity NOT IN ('rest', 'walking', 'running', 'sleeping') THEN 'bad_activity' END,
    CASE WHEN own_alert_type NOT IN ('normal', 'low_alert', 'high_alert', 'critical_alert')
        THEN 'bad_alert_type' END
) END AS reasons
FROM fields
