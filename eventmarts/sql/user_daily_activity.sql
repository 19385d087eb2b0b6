-- Per user and day: messages, reactions, subscriptions and non-NULL tags used.
WITH a AS (SELECT CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END AS user_id, * FROM feed_events)
SELECT user_id, date,
       count_if(event_type = 'message') AS messages,
       count_if(event_type = 'reaction') AS reactions,
       count_if(event_type = 'subscription') AS subscriptions,
       CAST(coalesce(sum(CASE WHEN event_type = 'message' THEN len(list_filter(event.tags, lambda x: x IS NOT NULL)) END), 0) AS BIGINT) AS tags_used
FROM a WHERE user_id IS NOT NULL
GROUP BY user_id, date
