-- Rows of every type in the 7 days ending 2022-05-31, payload flattened.
SELECT event_type, date, ts, lat, lon, event.message_id AS message_id, event.message_from AS message_from, event.message_to AS message_to, event.message_channel_to AS message_channel_to, event.message_group AS message_group, event.message AS message, event.tags AS tags, event.reaction_from AS reaction_from, event.reaction_type AS reaction_type, event."user" AS "user", event.subscription_channel AS subscription_channel
FROM feed_events
WHERE date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
