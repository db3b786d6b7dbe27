SELECT
    CAST(grouping(profile_label, activity, hour_of_day) AS INTEGER) AS rolled_up,
    profile_label,
    activity,
    hour_of_day,
    count(*) AS reading_count,
    count(DISTINCT patient_id) AS patient_count,
    avg(heart_rate) AS average_heart_rate,
    count(*) FILTER (alert_type <> 'normal') / count(*) AS alert_share
FROM (SELECT *, CAST(hour(event_time) AS INTEGER) AS hour_of_day FROM valid_readings)
LEFT JOIN patients USING (patient_id)
GROUP BY CUBE (profile_label, activity, hour_of_day)
HAVING reading_count > 0
