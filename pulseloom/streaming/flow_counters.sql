SELECT
    ingest_node,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS received,
    count(*) FILTER (reasons <> '') AS rejected,
    count(*) FILTER (reasons = '' AND heart_rate NOT BETWEEN 50 AND 109) AS routed_alert,
    count(*) FILTER (reasons = '' AND heart_rate BETWEEN 50 AND 109) AS routed_normal,
    count(*) FILTER (reasons = '') AS stored_records
FROM checked_posts
GROUP BY ALL
