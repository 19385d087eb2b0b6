-- Each author's top three tags over [2022-05-25, 2022-05-31]; ties to the greatest tag.
WITH posts AS (
    SELECT event.message_from AS user_id, 'post' AS signal, unnest(event.tags) AS tag
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND event.message_from IS NOT NULL
),
counts AS (
    SELECT user_id, signal, tag, count(*) AS cnt
    FROM (SELECT user_id, signal, tag FROM posts)
    WHERE tag IS NOT NULL
    GROUP BY user_id, signal, tag
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, signal ORDER BY cnt DESC, tag DESC) AS rn
    FROM counts
)
SELECT user_id,
       max(CASE WHEN signal = 'post' AND rn = 1 THEN tag END) AS post_tag_top_1,
       max(CASE WHEN signal = 'post' AND rn = 2 THEN tag END) AS post_tag_top_2,
       max(CASE WHEN signal = 'post' AND rn = 3 THEN tag END) AS post_tag_top_3
FROM ranked
GROUP BY user_id
