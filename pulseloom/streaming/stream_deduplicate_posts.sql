SELECT DISTINCT patient_id, device_id, event_time, heart_rate, activity FROM valid_posts
