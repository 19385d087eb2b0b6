-- Every stored event with its nearest city (NULL without coordinates).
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
)
SELECT f.event_type, f.date, f.ts, f.lat, f.lon, f.event.message_id AS message_id, f.event.message_from AS message_from, f.event.message_to AS message_to, f.event.message_channel_to AS message_channel_to, f.event.message_group AS message_group, f.event.message AS message, f.event.tags AS tags, f.event.reaction_from AS reaction_from, f.event.reaction_type AS reaction_type, f.event."user" AS "user", f.event.subscription_channel AS subscription_channel, nc.zone_id, nc.city
FROM feed_events f LEFT JOIN nc ON nc.lat = f.lat AND nc.lon = f.lon
