-- Per channel up to 2022-05-31: distinct subscribers, subscription rows, distinct posts.
WITH s AS (
    SELECT event.subscription_channel AS channel_id, count(DISTINCT event."user") AS subscribers, count(*) AS subscription_rows
    FROM feed_events WHERE event_type = 'subscription' AND date <= DATE '2022-05-31' AND event.subscription_channel IS NOT NULL
    GROUP BY event.subscription_channel
),
p AS (
    SELECT event.message_channel_to AS channel_id, count(DISTINCT event.message_id) AS posts
    FROM feed_events WHERE event_type = 'message' AND date <= DATE '2022-05-31' AND event.message_channel_to IS NOT NULL
    GROUP BY event.message_channel_to
),
ids AS (SELECT channel_id FROM channels UNION SELECT channel_id FROM s UNION SELECT channel_id FROM p)
SELECT i.channel_id, coalesce(s.subscribers, 0) AS subscribers, coalesce(s.subscription_rows, 0) AS subscription_rows,
       coalesce(p.posts, 0) AS posts
FROM ids i LEFT JOIN s USING (channel_id) LEFT JOIN p USING (channel_id)
