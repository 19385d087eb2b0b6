-- The depth-7 connection-interests mart of 2022-05-25.
WITH posts AS (
    SELECT event.message_from AS user_id, 'post' AS signal, unnest(event.tags) AS tag
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-19' AND DATE '2022-05-25'
      AND event.message_from IS NOT NULL
),
history AS (
    SELECT event.message_id AS message_id, event.tags AS tags
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-25' AND event.message_id IS NOT NULL AND len(event.tags) > 0
),
reactions AS (
    SELECT r.event.reaction_from AS user_id, r.event.reaction_type AS signal, unnest(h.tags) AS tag
    FROM feed_events r JOIN history h ON r.event.message_id = h.message_id
    WHERE r.event_type = 'reaction' AND r.date BETWEEN DATE '2022-05-19' AND DATE '2022-05-25'
      AND r.event.reaction_from IS NOT NULL
),
counts AS (
    SELECT user_id, signal, tag, count(*) AS cnt
    FROM (SELECT user_id, signal, tag FROM posts UNION ALL SELECT user_id, signal, tag FROM reactions)
    WHERE tag IS NOT NULL
    GROUP BY user_id, signal, tag
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, signal ORDER BY cnt DESC, tag DESC) AS rn
    FROM counts
),
profiles AS (
SELECT user_id,
       DATE '2022-05-25' AS date,
       max(CASE WHEN signal = 'post' AND rn = 1 THEN tag END) AS post_tag_top_1,
       max(CASE WHEN signal = 'post' AND rn = 2 THEN tag END) AS post_tag_top_2,
       max(CASE WHEN signal = 'post' AND rn = 3 THEN tag END) AS post_tag_top_3,
       max(CASE WHEN signal = 'like' AND rn = 1 THEN tag END) AS like_tag_top_1,
       max(CASE WHEN signal = 'like' AND rn = 2 THEN tag END) AS like_tag_top_2,
       max(CASE WHEN signal = 'like' AND rn = 3 THEN tag END) AS like_tag_top_3,
       max(CASE WHEN signal = 'dislike' AND rn = 1 THEN tag END) AS dislike_tag_top_1,
       max(CASE WHEN signal = 'dislike' AND rn = 2 THEN tag END) AS dislike_tag_top_2,
       max(CASE WHEN signal = 'dislike' AND rn = 3 THEN tag END) AS dislike_tag_top_3
FROM ranked
GROUP BY user_id
),
pm AS (
    SELECT event.message_from AS a, event.message_to AS b
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-19' AND DATE '2022-05-25'
      AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
edges AS (
    SELECT a AS user_id, b AS contact_id FROM pm WHERE a <> b
    UNION
    SELECT b AS user_id, a AS contact_id FROM pm WHERE a <> b
),
votes AS (
    SELECT e.user_id, p.like_tag_top_1, p.like_tag_top_2, p.like_tag_top_3, p.dislike_tag_top_1, p.dislike_tag_top_2, p.dislike_tag_top_3
    FROM edges e LEFT JOIN profiles p ON p.user_id = e.contact_id
),
long AS (
    SELECT user_id, 'like_tag_top_1' AS slot, like_tag_top_1 AS v FROM votes
    UNION ALL
    SELECT user_id, 'like_tag_top_2' AS slot, like_tag_top_2 AS v FROM votes
    UNION ALL
    SELECT user_id, 'like_tag_top_3' AS slot, like_tag_top_3 AS v FROM votes
    UNION ALL
    SELECT user_id, 'dislike_tag_top_1' AS slot, dislike_tag_top_1 AS v FROM votes
    UNION ALL
    SELECT user_id, 'dislike_tag_top_2' AS slot, dislike_tag_top_2 AS v FROM votes
    UNION ALL
    SELECT user_id, 'dislike_tag_top_3' AS slot, dislike_tag_top_3 AS v FROM votes
),
tally AS (
    SELECT user_id, slot, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY user_id, slot, v
),
best AS (
    SELECT user_id, slot, v FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, slot ORDER BY c DESC, v DESC) AS rn FROM tally
    ) WHERE rn = 1
),
contacts AS (
    SELECT u.user_id,
       max(CASE WHEN b.slot = 'like_tag_top_1' THEN b.v END) AS direct_like_tag_top_1,
       max(CASE WHEN b.slot = 'like_tag_top_2' THEN b.v END) AS direct_like_tag_top_2,
       max(CASE WHEN b.slot = 'like_tag_top_3' THEN b.v END) AS direct_like_tag_top_3,
       max(CASE WHEN b.slot = 'dislike_tag_top_1' THEN b.v END) AS direct_dislike_tag_top_1,
       max(CASE WHEN b.slot = 'dislike_tag_top_2' THEN b.v END) AS direct_dislike_tag_top_2,
       max(CASE WHEN b.slot = 'dislike_tag_top_3' THEN b.v END) AS direct_dislike_tag_top_3
    FROM (SELECT DISTINCT user_id FROM edges) u LEFT JOIN best b ON b.user_id = u.user_id
    GROUP BY u.user_id
),
channel_counts AS (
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
SELECT coalesce(c.user_id, s.user_id) AS user_id, DATE '2022-05-25' AS date, c.direct_like_tag_top_1, c.direct_like_tag_top_2, c.direct_like_tag_top_3, c.direct_dislike_tag_top_1, c.direct_dislike_tag_top_2, c.direct_dislike_tag_top_3,
       s.sub_verified_tag_top_1, s.sub_verified_tag_top_2, s.sub_verified_tag_top_3
FROM contacts c FULL OUTER JOIN subscribed s ON s.user_id = c.user_id
