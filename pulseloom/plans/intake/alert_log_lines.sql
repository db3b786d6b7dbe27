SELECT
    post_id,
    'WARN' AS severity,
    printf(
        '[DEMO ALERT] Paziente: %s | Battito: %d | Stato: %s | Attività: %s',
        patient_id, heart_rate, alert_status, activity
    ) AS log_text
FROM valid_posts
WHERE alert_status <> 'normal'
