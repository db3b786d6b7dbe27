SELECT
    *,
    (rank() OVER (PARTITION BY activity ORDER BY median_rate) - 1)
        / count(*) OVER (PARTITION BY activity) AS peer_share_below
FROM (
    SELECT
        patient_id,
        activity,
        count(*) AS reading_count,
        quantile_cont(heart_rate, 0.05) AS p05_rate,
        quantile_cont(heart_rate, 0.5) AS median_rate,
        quantile_cont(heart_rate, 0.95) AS p95_rate
    FROM valid_readings
    GROUP BY patient_id, activity
)
