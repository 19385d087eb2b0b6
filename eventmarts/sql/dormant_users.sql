-- Users with activity before 2022-05-04 and none in [2022-05-04, 2022-05-31].
WITH a AS (SELECT CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END AS user_id, date, ts FROM feed_events),
per_user AS (
    SELECT user_id, max(ts) AS last_ts, count(*) AS events,
           count_if(date < DATE '2022-05-04') AS earlier,
           count_if(date BETWEEN DATE '2022-05-04' AND DATE '2022-05-31') AS recent
    FROM a WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, p.last_ts, p.events, u.status
FROM per_user p LEFT JOIN users u ON u.user_id = p.user_id
WHERE p.earlier > 0 AND p.recent = 0
