WITH stepped AS (
    SELECT
        *,
        heart_rate <> lag(heart_rate) OVER in_order
            OR event_time > lag(event_time) OVER in_order + INTERVAL 60 SECOND AS opens
    FROM (
        SELECT device_id, event_time, max(heart_rate) AS heart_rate FROM valid_readings GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS run_no
    FROM stepped
)
SELECT
    device_id,
    min(event_time) AS run_start,
    max(event_time) AS run_end,
    heart_rate,
    count(*) AS point_count
FROM numbered
GROUP BY device_id, run_no, heart_rate
HAVING point_count >= 10
