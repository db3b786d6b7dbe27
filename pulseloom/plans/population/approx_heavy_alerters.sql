SELECT
    alert_type,
    patient_id,
    count(*) AS alerts_estimate,
    CAST(sum(count(*)) OVER (PARTITION BY alert_type) AS BIGINT) AS type_total
FROM readings
WHERE patient_id IS NOT NULL AND alert_type IN ('low_alert', 'high_alert', 'critical_alert')
GROUP BY alert_type, patient_id
QUALIFY 1000 * alerts_estimate >= type_total
