-- Top verified tags summed over each user's distinct subscribed channels (posts of [2022-05-19, 2022-05-25]).
WITH channel_counts AS (
    SELECT channel_id, tag, count(*) AS cnt FROM (
        SELECT event.message_channel_to AS channel_id, unnest(event.tags) AS tag
        FROM feed_events
        WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-19' AND DATE '2022-05-25'
          AND event.message_channel_to IS NOT NULL
    ) WHERE tag IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
    GROUP BY channel_id, tag
),
subs AS (
    SELECT DISTINCT event."user" AS user_id, event.subscription_channel AS channel_id
    FROM feed_events
    WHERE event_type = 'subscription' AND date <= DATE '2022-05-25'
      AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
),
cand AS (
    SELECT s.user_id, c.tag, sum(c.cnt) AS cnt
    FROM subs s JOIN channel_counts c ON c.channel_id = s.channel_id
    GROUP BY s.user_id, c.tag
),
sranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, tag DESC) AS rn FROM cand
),
subscribed AS (
    SELECT user_id,
       max(CASE WHEN rn = 1 THEN tag END) AS sub_verified_tag_top_1,
       max(CASE WHEN rn = 2 THEN tag END) AS sub_verified_tag_top_2,
       max(CASE WHEN rn = 3 THEN tag END) AS sub_verified_tag_top_3
    FROM sranked GROUP BY user_id
)
SELECT * FROM subscribed
