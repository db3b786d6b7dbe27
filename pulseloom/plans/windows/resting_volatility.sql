SELECT patient_id, count(*) AS resting_windows, avg(sdhr) AS mean_sdhr, max(sdhr) AS max_sdhr
FROM (
    SELECT patient_id, stddev_samp(heart_rate) AS sdhr
    FROM (
        SELECT
            *,
            time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 300, 10)))
                AS window_start
        FROM valid_readings
    )
    GROUP BY patient_id, window_start
    HAVING count(*) >= 2 AND bool_and(activity IN ('rest', 'sleeping'))
)
GROUP BY patient_id
