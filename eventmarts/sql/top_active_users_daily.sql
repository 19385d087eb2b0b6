-- Per day, the 20 most active users (ties to the lower id) and their share of attributed rows.
WITH a AS (SELECT date, CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END AS user_id FROM feed_events),
per_user AS (SELECT date, user_id, count(*) AS events FROM a WHERE user_id IS NOT NULL GROUP BY date, user_id),
totals AS (SELECT date, sum(events) AS total FROM per_user GROUP BY date),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY events DESC, user_id ASC) AS rank FROM per_user)
SELECT r.date, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.events, CAST(r.events AS DOUBLE) / t.total AS share
FROM ranked r JOIN totals t USING (date)
WHERE r.rank <= 20
