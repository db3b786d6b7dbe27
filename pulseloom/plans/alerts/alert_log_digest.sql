SELECT
    ingest_node,
    date_trunc('hour', logged_at) AS hour_start,
    is_damaged,
    nullif(status, '') AS alert_status,
    count(*) AS entry_count,
    count(DISTINCT nullif(patient_id, '')) AS patient_count,
    min(rate) AS min_rate,
    max(rate) AS max_rate
FROM (
    SELECT *, TRY_CAST(regexp_extract(rate_text, '^-?\d{1,9}$') AS INTEGER) AS rate
    FROM logged_alerts
)
GROUP BY ALL
