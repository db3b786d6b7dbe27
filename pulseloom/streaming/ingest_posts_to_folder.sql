SELECT patient_id, device_id, timestamp_text, heart_rate, activity, alert_type FROM valid_posts
