SELECT
    CAST(ratio_limit AS DOUBLE) AS ratio_limit,
    min_resting_alerts,
    count(window_start) AS suspected_windows,
    count(DISTINCT patient_id) AS suspected_patients
FROM (
    SELECT ratio_limit, unnest([1, 3, 5, 10]) AS min_resting_alerts
    FROM (SELECT unnest([0.25, 0.5, 0.75]) AS ratio_limit)
)
LEFT JOIN archive_windows
    ON patient_id IS NOT NULL
    AND rest_alert_ratio > ratio_limit
    AND resting_alerts >= min_resting_alerts
GROUP BY ratio_limit, min_resting_alerts
