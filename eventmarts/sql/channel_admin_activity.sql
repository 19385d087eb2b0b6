-- Per channel administrator: posts to their channel in [2022-05-04, 2022-05-31] and the last one's time.
WITH p AS (
    SELECT event.message_channel_to AS channel_id, event.message_from AS user_id, count(*) AS posts, max(ts) AS last_post_ts
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-04' AND DATE '2022-05-31'
      AND event.message_channel_to IS NOT NULL AND event.message_from IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.channel_id, a.user_id, a.role, coalesce(p.posts, 0) AS posts, p.last_post_ts
FROM channel_admins a LEFT JOIN p ON p.channel_id = a.channel_id AND p.user_id = a.user_id
