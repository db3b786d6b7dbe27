SELECT
    strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
    strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
    patient_id,
    average_heart_rate,
    sdhr,
    total_readings,
    total_alerts,
    clinical_profile
FROM archive_windows
