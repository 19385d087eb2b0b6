-- Per channel and week of a post's first stored day: posts, tagged posts, likes and dislikes received.
WITH posts AS (
    SELECT event.message_id AS message_id, event.message_channel_to AS channel_id, min(date) AS first_date,
           max(CASE WHEN len(list_filter(event.tags, lambda x: x IS NOT NULL)) > 0 THEN 1 ELSE 0 END) AS tagged
    FROM feed_events WHERE event_type = 'message' AND event.message_channel_to IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT event.message_id AS message_id,
           count_if(event.reaction_type = 'like') AS likes, count_if(event.reaction_type = 'dislike') AS dislikes
    FROM feed_events WHERE event_type = 'reaction' AND event.message_id IS NOT NULL GROUP BY 1
)
SELECT p.channel_id, CAST(date_trunc('week', p.first_date) AS DATE) AS week, count(*) AS posts,
       CAST(sum(p.tagged) AS BIGINT) AS tagged_posts,
       CAST(coalesce(sum(r.likes), 0) AS BIGINT) AS likes, CAST(coalesce(sum(r.dislikes), 0) AS BIGINT) AS dislikes
FROM posts p LEFT JOIN r USING (message_id)
GROUP BY p.channel_id, week
