-- Per day: distinct acting users and rows of each event type.
SELECT date, count(DISTINCT CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END) AS active_users,
       count_if(event_type = 'message') AS messages,
       count_if(event_type = 'reaction') AS reactions,
       count_if(event_type = 'subscription') AS subscriptions
FROM feed_events
GROUP BY date
