WITH profiled AS (
    SELECT
        patient_id,
        window_start,
        count(*) FILTER (alert_type <> 'normal') AS total_alerts,
        CASE
            WHEN total_alerts = 0 THEN 'STABLE'
            WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
                THEN 'ARRHYTHMIA SUSPECTED'
            ELSE 'PHYSIOLOGICAL EXERTION'
        END AS clinical_profile
    FROM (
        SELECT
            *,
            time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 300, 10)))
                AS window_start
        FROM valid_readings
    )
    GROUP BY patient_id, window_start
),
numbered AS (
    SELECT
        this.*,
        before.clinical_profile AS previous_profile,
        count(*) FILTER (this.clinical_profile IS DISTINCT FROM before.clinical_profile)
            OVER (PARTITION BY this.patient_id ORDER BY this.window_start) AS run_no
    FROM profiled AS this
    LEFT JOIN profiled AS before
        ON before.patient_id = this.patient_id
        AND before.window_start = this.window_start - INTERVAL 10 SECOND
)
SELECT
    patient_id,
    min(window_start) AS first_window_start,
    max(window_start) AS last_window_start,
    count(*) AS window_count,
    clinical_profile,
    first(previous_profile ORDER BY window_start) AS previous_profile
FROM numbered
GROUP BY patient_id, run_no, clinical_profile
