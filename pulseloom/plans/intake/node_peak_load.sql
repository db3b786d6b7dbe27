SELECT
    ingest_node,
    time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
    count(*) AS post_count,
    CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
    max(in_second) AS peak_per_second,
    max(in_flush) AS peak_per_flush
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY ingest_node, time_bucket(INTERVAL 1 SECOND, received_at))
            AS in_second,
        count(*) OVER (PARTITION BY ingest_node, time_bucket(INTERVAL 10 SECOND, received_at))
            AS in_flush
    FROM checked_posts
)
GROUP BY ingest_node, hour_start
