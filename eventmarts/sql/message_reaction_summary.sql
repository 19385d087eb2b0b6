-- Per stored message id: likes, dislikes, other reactions, distinct reactors, first reaction time.
WITH ids AS (
    SELECT DISTINCT event.message_id AS message_id FROM feed_events
    WHERE event_type = 'message' AND event.message_id IS NOT NULL
),
r AS (
    SELECT event.message_id AS message_id,
           count_if(event.reaction_type = 'like') AS likes,
           count_if(event.reaction_type = 'dislike') AS dislikes,
           count_if(event.reaction_type IS NULL OR event.reaction_type NOT IN ('like', 'dislike')) AS other_reactions,
           count(DISTINCT event.reaction_from) AS reactors,
           min(ts) AS first_reaction_ts
    FROM feed_events WHERE event_type = 'reaction' AND event.message_id IS NOT NULL
    GROUP BY event.message_id
)
SELECT i.message_id, coalesce(r.likes, 0) AS likes, coalesce(r.dislikes, 0) AS dislikes,
       coalesce(r.other_reactions, 0) AS other_reactions, coalesce(r.reactors, 0) AS reactors, r.first_reaction_ts
FROM ids i LEFT JOIN r USING (message_id)
