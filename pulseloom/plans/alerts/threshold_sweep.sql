WITH limits AS (
    SELECT low_limit, unnest([100, 110, 120, 130]) AS high_limit
    FROM (SELECT unnest([40, 45, 50, 55]) AS low_limit)
),
per_patient AS (
    SELECT
        low_limit,
        high_limit,
        count(*) FILTER (heart_rate < low_limit) AS low,
        count(*) FILTER (heart_rate >= high_limit AND activity <> 'rest') AS high,
        count(*) FILTER (heart_rate >= high_limit AND activity = 'rest') AS critical
    FROM limits
    LEFT JOIN valid_readings ON heart_rate < low_limit OR heart_rate >= high_limit
    GROUP BY low_limit, high_limit, patient_id
)
SELECT
    low_limit,
    high_limit,
    CAST(sum(low) AS BIGINT) AS low_alerts,
    CAST(sum(high) AS BIGINT) AS high_alerts,
    CAST(sum(critical) AS BIGINT) AS critical_alerts,
    count(*) FILTER (low + high + critical > 0) AS alerted_patients,
    count(*) FILTER (low + critical > high) AS suspected_patients
FROM per_patient
GROUP BY low_limit, high_limit
