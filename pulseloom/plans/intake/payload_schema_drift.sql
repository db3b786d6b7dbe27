WITH bodies AS (
    SELECT
        post_id,
        body,
        received_at,
        CAST(received_at AS DATE) AS received_day,
        count(*) OVER (PARTITION BY CAST(received_at AS DATE)) AS day_objects
    FROM checked_posts
    WHERE body IS NOT NULL
),
members AS (
    SELECT
        received_day,
        received_at,
        day_objects,
        member.key AS member_name,
        CASE member.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN if(regexp_matches(member.value, '[.eE]'), 'number', 'integer')
            ELSE lower(member.type)
        END AS json_type
    FROM bodies, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY post_id, member.key ORDER BY member.id DESC) = 1
)
SELECT
    received_day,
    member_name,
    json_type,
    count(*) AS post_count,
    min(received_at) AS first_received_at,
    count(*) / any_value(day_objects) AS post_share,
    CASE
        WHEN member_name NOT IN
            ('patient_id', 'device_id', 'timestamp', 'heart_rate', 'activity', 'alert_type')
            THEN 'undeclared'
        WHEN json_type = if(member_name = 'heart_rate', 'integer', 'string') THEN 'expected'
        ELSE 'unexpected'
    END AS schema_fit
FROM members
GROUP BY received_day, member_name, json_type
