SELECT
    post_id,
    patient_id,
    event_time,
    heart_rate,
    base_rate,
    heart_rate - base_rate AS deviation,
    heart_rate BETWEEN 50 AND 109 AS missed_by_thresholds
FROM valid_posts
JOIN patients USING (patient_id)
WHERE activity IN ('rest', 'sleeping')
    AND base_rate BETWEEN 30 AND 250
    AND abs(heart_rate - base_rate) >= 30
