WITH RECURSIVE queued AS MATERIALIZED (
    -- Each post with the size of the batch that it would open.
    SELECT
        ingest_node,
        post_id,
        received_at,
        row_number() OVER (PARTITION BY ingest_node ORDER BY received_at, post_id) AS place,
        count(*) OVER (
            PARTITION BY ingest_node ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 9999999 FOLLOWING
        ) AS last_in_time,
        least(20, last_in_time - place + 1) AS size
    FROM valid_posts
),
openers AS (
    SELECT *, CAST(1 AS BIGINT) AS batch_no FROM queued WHERE place = 1
    UNION ALL
    SELECT queued.*, batch_no + 1
    FROM openers
    JOIN queued
        ON queued.ingest_node = openers.ingest_node AND queued.place = openers.place + openers.size
)
SELECT
    opener.ingest_node,
    batch_no,
    opener.received_at AS opened_at,
    if(opener.size = 20, closer.received_at, opener.received_at + INTERVAL 10 SECOND) AS flushed_at,
    opener.post_id AS first_post_id,
    closer.post_id AS last_post_id,
    CAST(opener.size AS INTEGER) AS record_count,
    if(opener.size = 20, 'size', 'age') AS flush_reason
FROM openers AS opener
JOIN queued AS closer
    ON closer.ingest_node = opener.ingest_node AND closer.place = opener.place + opener.size - 1
