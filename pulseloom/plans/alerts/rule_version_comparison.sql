SELECT
    CASE
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate < 110 THEN 'normal'
        WHEN heart_rate >= 110 THEN if(activity = 'rest', 'critical_alert', 'high_alert')
    END AS current_label,
    CASE
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate <= 110 THEN 'normal'
        WHEN heart_rate > 110 THEN if(activity = 'rest', 'critical_alert', 'high_alert')
    END AS earlier_label,
    CASE
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate <= 110 THEN 'normal'
        WHEN heart_rate > 110 THEN 'high_alert'
    END AS earlier_plain_label,
    count(*) AS reading_count,
    count(DISTINCT patient_id) AS patient_count
FROM readings
GROUP BY ALL
