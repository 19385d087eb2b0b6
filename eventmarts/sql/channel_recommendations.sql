-- Per user: the ten public channels that most of their contacts subscribe to and they don't.
WITH sent AS (
    SELECT event.message_from AS u, event.message_to AS v FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31' AND event.message_from <> event.message_to
),
contacts AS (
    SELECT u, v FROM sent UNION SELECT v, u FROM sent
),
subs AS (
    SELECT DISTINCT event."user" AS u, event.subscription_channel AS channel_id FROM feed_events
    WHERE event_type = 'subscription' AND date <= DATE '2022-05-31'
),
counts AS (
    SELECT c.u AS user_id, s.channel_id, count(*) AS contacts_subscribed
    FROM contacts c JOIN subs s ON s.u = c.v JOIN channels h ON h.channel_id = s.channel_id AND h.is_public
    WHERE NOT EXISTS (SELECT 1 FROM subs o WHERE o.u = c.u AND o.channel_id = s.channel_id)
    GROUP BY c.u, s.channel_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY contacts_subscribed DESC, channel_id) AS INTEGER) AS rank,
       channel_id, contacts_subscribed
FROM counts QUALIFY rank <= 10
