-- Stored rows breaking a payload rule, with the first rule broken.
WITH ids AS (
    SELECT DISTINCT event.message_id AS message_id FROM feed_events
    WHERE event_type = 'message' AND event.message_id IS NOT NULL
),
checked AS (
    SELECT event_type, date, ts, lat, lon, event.message_id AS message_id, event.message_from AS message_from, event.message_to AS message_to, event.message_channel_to AS message_channel_to, event.message_group AS message_group, event.message AS message, event.tags AS tags, event.reaction_from AS reaction_from, event.reaction_type AS reaction_type, event."user" AS "user", event.subscription_channel AS subscription_channel,
      CASE
        WHEN (CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END) IS NULL THEN 'no_actor'
        WHEN (event_type IN ('message', 'reaction') AND event.message_id IS NULL)
          OR (event_type = 'subscription' AND event.subscription_channel IS NULL) THEN 'no_target'
        WHEN event_type = 'reaction' AND (event.reaction_type IS NULL OR event.reaction_type NOT IN ('like', 'dislike')) THEN 'bad_reaction_type'
        WHEN event_type = 'reaction' AND event.message_id NOT IN (SELECT message_id FROM ids) THEN 'dangling_reaction'
        WHEN (lat IS NULL) <> (lon IS NULL) THEN 'half_coordinates'
        WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range'
      END AS reason
    FROM feed_events
)
SELECT * FROM checked WHERE reason IS NOT NULL
