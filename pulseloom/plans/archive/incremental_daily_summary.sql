SELECT
    patient_id,
    event_day,
    count(*) AS total_readings,
    count(*) FILTER (alert_type <> 'normal') AS total_alerts,
    avg(heart_rate) AS average_heart_rate,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    stddev_samp(heart_rate) AS sdhr,
    count(DISTINCT CAST(landed_at AS DATE)) AS load_count,
    max(CAST(landed_at AS DATE)) AS last_load_day
FROM valid_readings
GROUP BY patient_id, event_day
