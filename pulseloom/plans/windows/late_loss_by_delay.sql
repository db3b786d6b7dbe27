WITH arrivals AS (
    SELECT
        alert_type,
        time_bucket(INTERVAL 10 SECOND, event_time) AS last_window_start,
        max(event_time) OVER (
            ORDER BY epoch_us(time_bucket(INTERVAL 15 SECOND, landed_at))
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM timed_readings
),
losses AS (
    SELECT *, len([
        n FOR n IN range(1, 31)
        IF last_window_start + to_seconds(10 * n) <= newest_before - to_minutes(delay_minutes)
    ]) AS lost
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 1440]) AS delay_minutes FROM arrivals)
)
SELECT
    delay_minutes,
    count(*) FILTER (lost = 0) AS kept_rows,
    count(*) FILTER (lost BETWEEN 1 AND 29) AS partly_lost_rows,
    count(*) FILTER (lost = 30) AS lost_rows,
    CAST(coalesce(sum(lost), 0) AS BIGINT) AS lost_windows,
    count(*) FILTER (lost = 30 AND alert_type = 'critical_alert') AS lost_critical
FROM (SELECT unnest([1, 5, 10, 30, 60, 1440]) AS delay_minutes)
LEFT JOIN losses USING (delay_minutes)
GROUP BY delay_minutes
