SELECT line AS line_text, count(*) AS copies FROM folder_records WHERE is_visible GROUP BY line
