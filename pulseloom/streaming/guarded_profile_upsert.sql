WITH cutoffs AS (
    SELECT
        CAST(landed_at AS DATE) AS delivery_day,
        max(max(event_time)) OVER (
            ORDER BY CAST(landed_at AS DATE) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS cutoff
    FROM timed_readings
    WHERE event_time <= landed_at + INTERVAL 5 MINUTE
    GROUP BY CAST(landed_at AS DATE)
)
SELECT
    window_start,
    window_end,
    patient_id,
    avg(heart_rate) AS average_heart_rate,
    stddev_samp(heart_rate) AS sdhr,
    count(patient_id) AS total_readings,
    count(*) FILTER (alert_type IN ('low_alert', 'high_alert', 'critical_alert')) AS total_alerts,
    CASE
        WHEN total_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
            THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS clinical_profile
FROM windowed_readings
JOIN cutoffs ON CAST(landed_at AS DATE) = delivery_day
WHERE event_time <= landed_at + INTERVAL 5 MINUTE AND coalesce(window_end > cutoff, true)
GROUP BY window_start, window_end, patient_id
