SELECT
    post_id,
    body IS NOT NULL AS is_object,
    patient_id,
    device_id,
    timestamp_text,
    heart_rate_text,
    activity
FROM checked_posts
