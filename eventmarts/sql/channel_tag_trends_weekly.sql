-- Per channel, Monday week and verified tag: uses that week and the week before, weeks up to that of 2022-05-31.
WITH t AS (
    SELECT event.message_channel_to AS channel_id, CAST(date_trunc('week', date) AS DATE) AS week, unnest(event.tags) AS tag
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31' AND event.message_channel_to IS NOT NULL
),
w AS (
    SELECT channel_id, week, tag, count(*) AS uses FROM t
    WHERE tag IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
    GROUP BY ALL
),
keys AS (
    SELECT channel_id, week, tag FROM w
    UNION
    SELECT channel_id, CAST(week + INTERVAL 7 DAY AS DATE), tag FROM w
    WHERE CAST(week + INTERVAL 7 DAY AS DATE) <= CAST(date_trunc('week', DATE '2022-05-31') AS DATE)
)
SELECT k.channel_id, k.week, k.tag,
       CAST(coalesce(a.uses, 0) AS BIGINT) AS uses, CAST(coalesce(b.uses, 0) AS BIGINT) AS prev_uses
FROM keys k
LEFT JOIN w a ON a.channel_id = k.channel_id AND a.week = k.week AND a.tag = k.tag
LEFT JOIN w b ON b.channel_id = k.channel_id AND b.week = CAST(k.week - INTERVAL 7 DAY AS DATE) AND b.tag = k.tag
