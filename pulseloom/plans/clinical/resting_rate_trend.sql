SELECT
    *,
    CAST(count(*) OVER past_week AS INTEGER) AS baseline_days,
    median(resting_rate) OVER past_week AS baseline_rate,
    resting_rate - baseline_rate AS rate_rise,
    coalesce(baseline_days >= 2 AND rate_rise >= 10, false) AS is_rising
FROM (
    SELECT patient_id, event_day, quantile_cont(heart_rate, 0.5) AS resting_rate
    FROM valid_readings
    WHERE activity = 'rest'
    GROUP BY patient_id, event_day
)
WINDOW past_week AS (
    PARTITION BY patient_id ORDER BY event_day
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
