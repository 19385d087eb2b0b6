-- Per acting user: first and last activity, active days and rows.
WITH a AS (SELECT CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END AS user_id, date, ts FROM feed_events)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT date) AS active_days, count(*) AS events
FROM a WHERE user_id IS NOT NULL
GROUP BY user_id
