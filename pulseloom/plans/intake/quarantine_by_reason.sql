SELECT ingest_node, received_day, reason, count(*) AS post_count, count(*) / received AS post_share
FROM (
    SELECT
        ingest_node,
        CAST(received_at AS DATE) AS received_day,
        count(*) OVER (PARTITION BY ingest_node, CAST(received_at AS DATE)) AS received,
        unnest(string_split(reasons, ',')) AS reason
    FROM checked_posts
)
WHERE reason <> ''
GROUP BY ingest_node, received_day, reason, received
