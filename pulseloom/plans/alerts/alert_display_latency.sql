SELECT
    CAST(landed_at AS DATE) AS landed_day,
    alert_type,
    count(*) AS alert_count,
    count(*) FILTER (wait <= 25) AS on_time_alerts,
    count(*) FILTER (wait > 25 AND wait <= 300) AS delayed_alerts,
    count(*) FILTER (wait > 300) AS stale_alerts,
    count(*) FILTER (wait IS NULL) AS untimed_alerts,
    avg(wait) FILTER (wait <= 300) AS mean_fresh_seconds
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 SECOND, landed_at) + INTERVAL 15 SECOND AS shown_at,
        if(event_time <= landed_at, (epoch_us(shown_at) - epoch_us(event_time)) / 1e6, NULL) AS wait
    FROM valid_readings
    WHERE alert_type <> 'normal'
)
GROUP BY landed_day, alert_type
