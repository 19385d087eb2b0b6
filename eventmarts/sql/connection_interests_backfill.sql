-- The depth-7 connection-interests mart for every run date of May 2022 (per-date brute force).
WITH profiles AS (
WITH days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2022-05-01', DATE '2022-05-31', INTERVAL 1 DAY) AS g(d)
),
posts AS (
    SELECT d.run_date, p.user_id, 'post' AS signal, p.tag
    FROM days d JOIN (
        SELECT date, event.message_from AS user_id, unnest(event.tags) AS tag
        FROM feed_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
    ) p ON p.date BETWEEN d.run_date - 6 AND d.run_date
),
history AS (
    SELECT event.message_id AS message_id, date AS message_date, event.tags AS tags
    FROM feed_events
    WHERE event_type = 'message' AND event.message_id IS NOT NULL AND len(event.tags) > 0
),
matched AS (
    SELECT r.date AS reaction_date, h.message_date, r.event.reaction_from AS user_id,
           r.event.reaction_type AS signal, h.tags
    FROM feed_events r JOIN history h ON r.event.message_id = h.message_id
    WHERE r.event_type = 'reaction' AND r.event.reaction_from IS NOT NULL
),
reactions AS (
    SELECT d.run_date, m.user_id, m.signal, unnest(m.tags) AS tag
    FROM days d JOIN matched m
      ON m.reaction_date BETWEEN d.run_date - 6 AND d.run_date AND m.message_date <= d.run_date
),
counts AS (
    SELECT run_date, user_id, signal, tag, count(*) AS cnt
    FROM (SELECT run_date, user_id, signal, tag FROM posts UNION ALL SELECT run_date, user_id, signal, tag FROM reactions)
    WHERE tag IS NOT NULL
    GROUP BY run_date, user_id, signal, tag
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, user_id, signal ORDER BY cnt DESC, tag DESC) AS rn
    FROM counts
)
SELECT user_id, run_date AS date,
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
GROUP BY user_id, run_date
),
days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2022-05-01', DATE '2022-05-31', INTERVAL 1 DAY) AS g(d)
),
pm AS (
    SELECT date, event.message_from AS a, event.message_to AS b FROM feed_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
      AND event.message_from <> event.message_to
),
edges AS (
    SELECT DISTINCT d.run_date, x.user_id, x.contact_id
    FROM days d JOIN (
        SELECT date, a AS user_id, b AS contact_id FROM pm UNION ALL SELECT date, b AS user_id, a AS contact_id FROM pm
    ) x ON x.date BETWEEN d.run_date - 6 AND d.run_date
),
votes AS (
    SELECT e.run_date, e.user_id, p.like_tag_top_1, p.like_tag_top_2, p.like_tag_top_3, p.dislike_tag_top_1, p.dislike_tag_top_2, p.dislike_tag_top_3
    FROM edges e LEFT JOIN profiles p ON p.user_id = e.contact_id AND p.date = e.run_date
),
long AS (
    SELECT run_date, user_id, 'like_tag_top_1' AS slot, like_tag_top_1 AS v FROM votes
    UNION ALL
    SELECT run_date, user_id, 'like_tag_top_2' AS slot, like_tag_top_2 AS v FROM votes
    UNION ALL
    SELECT run_date, user_id, 'like_tag_top_3' AS slot, like_tag_top_3 AS v FROM votes
    UNION ALL
    SELECT run_date, user_id, 'dislike_tag_top_1' AS slot, dislike_tag_top_1 AS v FROM votes
    UNION ALL
    SELECT run_date, user_id, 'dislike_tag_top_2' AS slot, dislike_tag_top_2 AS v FROM votes
    UNION ALL
    SELECT run_date, user_id, 'dislike_tag_top_3' AS slot, dislike_tag_top_3 AS v FROM votes
),
tally AS (SELECT run_date, user_id, slot, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL),
best AS (
    SELECT run_date, user_id, slot, v FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, user_id, slot ORDER BY c DESC, v DESC) AS rn FROM tally
    ) WHERE rn = 1
),
contacts AS (
    SELECT u.run_date, u.user_id,
           max(CASE WHEN b.slot = 'like_tag_top_1' THEN b.v END) AS direct_like_tag_top_1,
           max(CASE WHEN b.slot = 'like_tag_top_2' THEN b.v END) AS direct_like_tag_top_2,
           max(CASE WHEN b.slot = 'like_tag_top_3' THEN b.v END) AS direct_like_tag_top_3,
           max(CASE WHEN b.slot = 'dislike_tag_top_1' THEN b.v END) AS direct_dislike_tag_top_1,
           max(CASE WHEN b.slot = 'dislike_tag_top_2' THEN b.v END) AS direct_dislike_tag_top_2,
           max(CASE WHEN b.slot = 'dislike_tag_top_3' THEN b.v END) AS direct_dislike_tag_top_3
    FROM (SELECT DISTINCT run_date, user_id FROM edges) u
    LEFT JOIN best b ON b.run_date = u.run_date AND b.user_id = u.user_id
    GROUP BY u.run_date, u.user_id
),
ctags AS (
    SELECT date, channel_id, tag FROM (
        SELECT date, event.message_channel_to AS channel_id, unnest(event.tags) AS tag FROM feed_events
        WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL
    ) WHERE tag IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
),
channel_counts AS (
    SELECT d.run_date, c.channel_id, c.tag, count(*) AS cnt
    FROM days d JOIN ctags c ON c.date BETWEEN d.run_date - 6 AND d.run_date
    GROUP BY ALL
),
subs AS (
    SELECT event."user" AS user_id, event.subscription_channel AS channel_id, min(date) AS since FROM feed_events
    WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
    GROUP BY 1, 2
),
cand AS (
    SELECT c.run_date, s.user_id, c.tag, sum(c.cnt) AS cnt
    FROM subs s JOIN channel_counts c ON c.channel_id = s.channel_id AND s.since <= c.run_date
    GROUP BY ALL
),
sranked AS (SELECT *, row_number() OVER (PARTITION BY run_date, user_id ORDER BY cnt DESC, tag DESC) AS rn FROM cand),
subscribed AS (
    SELECT run_date, user_id,
           max(CASE WHEN rn = 1 THEN tag END) AS sub_verified_tag_top_1,
           max(CASE WHEN rn = 2 THEN tag END) AS sub_verified_tag_top_2,
           max(CASE WHEN rn = 3 THEN tag END) AS sub_verified_tag_top_3
    FROM sranked GROUP BY run_date, user_id
)
SELECT coalesce(c.user_id, s.user_id) AS user_id, coalesce(c.run_date, s.run_date) AS date,
       c.direct_like_tag_top_1, c.direct_like_tag_top_2, c.direct_like_tag_top_3, c.direct_dislike_tag_top_1, c.direct_dislike_tag_top_2, c.direct_dislike_tag_top_3,
       s.sub_verified_tag_top_1, s.sub_verified_tag_top_2, s.sub_verified_tag_top_3
FROM contacts c FULL OUTER JOIN subscribed s ON s.user_id = c.user_id AND s.run_date = c.run_date
