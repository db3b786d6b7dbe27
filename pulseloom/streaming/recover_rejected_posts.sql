WITH lists AS (
    SELECT post_id, CASE
        WHEN body IS NOT NULL THEN [json(body)]
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\[')
            THEN json_extract(payload, '$[*]')
    END AS items
    FROM checked_posts
    WHERE reasons <> ''
),
items AS (
    SELECT post_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no, unnest(items) AS item
    FROM lists
),
unwrapped AS (
    SELECT post_id, item_no, CASE
        WHEN len(json_keys(item)) = 1 AND json_type(json_extract(item, '$.*')[1]) = 'OBJECT'
            THEN json_extract(item, '$.*')[1]
        ELSE item
    END AS record
    FROM items
    WHERE json_type(item) = 'OBJECT'
),
repaired AS (
    SELECT
        *,
        json_extract_string(record, 'timestamp') AS time_text,
        CASE
            WHEN time_text LIKE '0000%' OR NOT regexp_full_match(time_text,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?') THEN NULL
            WHEN regexp_matches(time_text, ':.*[Z+-]')
                THEN make_timestamp(epoch_us(TRY_CAST(time_text AS TIMESTAMPTZ)))
            ELSE TRY_CAST(time_text AS TIMESTAMP)
        END AS event_time,
        json_extract_string(record, 'heart_rate') AS rate_text,
        if(regexp_full_match(rate_text, '[0-9]{1,3}'), TRY_CAST(rate_text AS INTEGER), NULL)
            AS heart_rate,
        lower(trim(json_extract_string(record, 'activity'), ' ')) AS activity,
        lower(trim(json_extract_string(record, 'alert_type'), ' ')) AS own_label
    FROM unwrapped
)
SELECT
    post_id,
    item_no,
    json_extract_string(record, 'patient_id') AS patient_id,
    json_extract_string(record, 'device_id') AS device_id,
    event_time,
    heart_rate,
    activity,
    CASE
        WHEN own_label IN ('normal', 'low_alert', 'high_alert', 'critical_alert') THEN own_label
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate < 110 THEN 'normal'
        WHEN activity = 'rest' THEN 'critical_alert'
        ELSE 'high_alert'
    END AS alert_type
FROM repaired
WHERE json_type(record, 'patient_id') = 'VARCHAR'
    AND json_type(record, 'device_id') = 'VARCHAR'
    AND event_time IS NOT NULL
    AND heart_rate BETWEEN 30 AND 250
    AND activity IN ('rest', 'walking', 'running', 'sleeping')
