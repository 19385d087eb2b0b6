-- The event log without the rows that name a deleted account.
SELECT event_type, date, ts, lat, lon, event.*
FROM feed_events
WHERE NOT EXISTS (
    SELECT 1 FROM users u WHERE u.status = 'deleted'
    AND u.user_id IN (event.message_from, event.message_to, event.reaction_from, event."user")
)
