-- Each user's top three liked and disliked tags over [2022-05-25, 2022-05-31];
-- reacted messages of any age up to 2022-05-31; any reaction type gives a row.
WITH history AS (
    SELECT event.message_id AS message_id, event.tags AS tags
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31' AND event.message_id IS NOT NULL AND len(event.tags) > 0
),
reactions AS (
    SELECT r.event.reaction_from AS user_id, r.event.reaction_type AS signal, unnest(h.tags) AS tag
    FROM feed_events r JOIN history h ON r.event.message_id = h.message_id
    WHERE r.event_type = 'reaction' AND r.date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND r.event.reaction_from IS NOT NULL
),
counts AS (
    SELECT user_id, signal, tag, count(*) AS cnt
    FROM (SELECT user_id, signal, tag FROM reactions)
    WHERE tag IS NOT NULL
    GROUP BY user_id, signal, tag
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, signal ORDER BY cnt DESC, tag DESC) AS rn
    FROM counts
)
SELECT user_id,
       max(CASE WHEN signal = 'like' AND rn = 1 THEN tag END) AS like_tag_top_1,
       max(CASE WHEN signal = 'like' AND rn = 2 THEN tag END) AS like_tag_top_2,
       max(CASE WHEN signal = 'like' AND rn = 3 THEN tag END) AS like_tag_top_3,
       max(CASE WHEN signal = 'dislike' AND rn = 1 THEN tag END) AS dislike_tag_top_1,
       max(CASE WHEN signal = 'dislike' AND rn = 2 THEN tag END) AS dislike_tag_top_2,
       max(CASE WHEN signal = 'dislike' AND rn = 3 THEN tag END) AS dislike_tag_top_3
FROM ranked
GROUP BY user_id
