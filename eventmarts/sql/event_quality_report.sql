-- Per day and event type: rows, repeated rows, missing coordinates and actors, odd reaction types, dangling reactions.
WITH ids AS (
    SELECT DISTINCT event.message_id AS message_id FROM feed_events
    WHERE event_type = 'message' AND event.message_id IS NOT NULL
),
rows_ AS (
    SELECT f.*, (CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END) AS actor,
           (f.event_type = 'reaction' AND (f.event.message_id IS NULL OR f.event.message_id NOT IN (SELECT message_id FROM ids))) AS dangling
    FROM feed_events f
),
distinct_rows AS (
    SELECT date, event_type, count(*) AS n FROM (SELECT DISTINCT event_type, date, ts, lat, lon, event FROM feed_events)
    GROUP BY date, event_type
)
SELECT r.date, r.event_type, count(*) AS rows, count(*) - max(d.n) AS duplicate_rows,
       count_if(r.lat IS NULL OR r.lon IS NULL) AS null_coordinates,
       count_if(r.actor IS NULL) AS missing_actor,
       count_if(r.event_type = 'reaction' AND (r.event.reaction_type IS NULL OR r.event.reaction_type NOT IN ('like', 'dislike'))) AS odd_reaction_type,
       count_if(r.dangling) AS dangling_reactions
FROM rows_ r JOIN distinct_rows d ON d.date = r.date AND d.event_type = r.event_type
GROUP BY r.date, r.event_type
