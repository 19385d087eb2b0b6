-- Every per-user tag count for posts, likes and dislikes over [2022-05-04, 2022-05-31], ranked.
WITH posts AS (
    SELECT event.message_from AS user_id, 'post' AS signal, unnest(event.tags) AS tag
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-04' AND DATE '2022-05-31'
      AND event.message_from IS NOT NULL
),
history AS (
    SELECT event.message_id AS message_id, event.tags AS tags
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31' AND event.message_id IS NOT NULL AND len(event.tags) > 0
),
reactions AS (
    SELECT r.event.reaction_from AS user_id, r.event.reaction_type AS signal, unnest(h.tags) AS tag
    FROM feed_events r JOIN history h ON r.event.message_id = h.message_id
    WHERE r.event_type = 'reaction' AND r.date BETWEEN DATE '2022-05-04' AND DATE '2022-05-31'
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
)
SELECT user_id, signal, tag, cnt AS count, CAST(rn AS INTEGER) AS rank
FROM ranked
WHERE signal IN ('post', 'like', 'dislike')
