-- Per channel and verified tag over [2022-05-25, 2022-05-31]: uses and distinct posts.
WITH t AS (
    SELECT event.message_channel_to AS channel_id, event.message_id AS message_id, unnest(event.tags) AS tag
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND event.message_channel_to IS NOT NULL
)
SELECT channel_id, tag, count(*) AS uses, count(DISTINCT message_id) AS posts
FROM t WHERE tag IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
GROUP BY channel_id, tag
