-- For each day, the ten messages first stored that day with the most likes (ties to the lower id).
WITH days AS (
    SELECT event.message_id AS message_id, min(date) AS day FROM feed_events
    WHERE event_type = 'message' AND event.message_id IS NOT NULL GROUP BY event.message_id
),
likes AS (
    SELECT event.message_id AS message_id, count(*) AS likes FROM feed_events
    WHERE event_type = 'reaction' AND event.reaction_type = 'like' AND event.message_id IS NOT NULL
    GROUP BY event.message_id
),
ranked AS (
    SELECT d.day, l.message_id, l.likes,
           row_number() OVER (PARTITION BY d.day ORDER BY l.likes DESC, l.message_id ASC) AS rank
    FROM likes l JOIN days d USING (message_id)
)
SELECT day AS date, CAST(rank AS INTEGER) AS rank, message_id, likes FROM ranked WHERE rank <= 10
