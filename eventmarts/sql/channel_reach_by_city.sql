-- Per channel and current city: distinct subscribers living there now.
WITH pos AS (
    SELECT DISTINCT lat, lon FROM feed_events WHERE lat IS NOT NULL AND lon IS NOT NULL
),
nc AS (
    SELECT lat, lon, city_id AS zone_id, city, timezone FROM (
        SELECT p.lat, p.lon, c.city_id, c.city, c.timezone,
               row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY
                   2 * 6371.0 * asin(sqrt(least(1.0,
                       pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
                       + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2)))),
                   c.city_id) AS rn
        FROM pos p CROSS JOIN cities c
        WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
    ) WHERE rn = 1
),
lm0 AS (
    SELECT event.message_from AS user_id, ts, event.message_id AS message_id,
           min(struct_pack(d := date, la := lat, lo := lon)) AS p
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31'
      AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY 1, 2, 3
),
lm AS (
    SELECT l.user_id, l.ts, l.message_id, l.p.d AS date, l.p.la AS lat, l.p.lo AS lon, nc.zone_id, nc.city, nc.timezone
    FROM lm0 l JOIN nc ON nc.lat = l.p.la AND nc.lon = l.p.lo
),
last_msg AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC) AS rn FROM lm
    ) WHERE rn = 1
),
subs AS (
    SELECT DISTINCT event."user" AS user_id, event.subscription_channel AS channel_id FROM feed_events
    WHERE event_type = 'subscription' AND date <= DATE '2022-05-31'
      AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
)
SELECT s.channel_id, l.zone_id, count(*) AS subscribers
FROM subs s JOIN last_msg l USING (user_id)
GROUP BY 1, 2
