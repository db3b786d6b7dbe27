-- Each timed reading once for each of its 30 windows.
SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 300, 10)))
            AS window_start
    FROM timed_readings
)
