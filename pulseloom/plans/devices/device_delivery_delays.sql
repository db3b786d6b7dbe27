SELECT
    device_id,
    count(*) AS reading_count,
    min(delay_us) / 1e6 AS min_delay,
    quantile_cont(delay_us, 0.5) / 1e6 AS median_delay,
    max(delay_us) / 1e6 AS max_delay,
    count(*) FILTER (delay_us > 600000000) AS late_rows,
    count(*) FILTER (delay_us < 0) AS future_rows,
    min_delay < -600 AS endangers_others
FROM (SELECT *, epoch_us(landed_at) - epoch_us(event_time) AS delay_us FROM timed_readings)
WHERE device_id IS NOT NULL
GROUP BY device_id
