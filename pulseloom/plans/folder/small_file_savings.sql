SELECT
    date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS hour_start,
    count(*) AS file_count,
    CAST(sum(records) AS BIGINT) AS record_count,
    CAST(sum(strlen(ndjson)) AS BIGINT) AS total_bytes,
    count(*) FILTER (records = 1) AS single_record_files,
    (record_count - file_count) / nullif(record_count, 0) AS file_reduction,
    record_count >= 20 * file_count AS meets_goal
FROM (SELECT *, len(regexp_extract_all(ndjson, '[^ \t\r\n][^\n]*')) AS records FROM batch_files)
WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
GROUP BY hour_start
