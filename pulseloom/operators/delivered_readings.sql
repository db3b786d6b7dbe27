-- Windowed readings with whether the window was still open when their daily delivery came.
SELECT windowed_readings.*, coalesce(window_end > cutoff, true) AS was_open
FROM windowed_readings
JOIN (
    SELECT
        CAST(landed_at AS DATE) AS delivery_day,
        max(max(event_time)) OVER (
            ORDER BY CAST(landed_at AS DATE) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS cutoff
    FROM timed_readings
    GROUP BY CAST(landed_at AS DATE)
) ON CAST(landed_at AS DATE) = delivery_day
