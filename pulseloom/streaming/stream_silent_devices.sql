SELECT
    device_id,
    received_at AS last_seen_at,
    received_at + INTERVAL 10 MINUTE AS alarm_at,
    lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT device_id, received_at FROM valid_posts)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM checked_posts)) > alarm_at
