WITH observed AS (
    SELECT
        patient_id,
        date_trunc('minute', event_time) AS minute_start,
        avg(heart_rate) AS minute_rate,
        count(*) AS reading_count
    FROM valid_readings
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        date_diff('minute', minute_start, lead(minute_start) OVER in_order) AS distance,
        lead(minute_rate) OVER in_order AS next_rate
    FROM observed
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY minute_start)
)
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT
    patient_id,
    minute_start + to_minutes(step),
    minute_rate + (next_rate - minute_rate) * step / distance,
    0,
    true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 6)
