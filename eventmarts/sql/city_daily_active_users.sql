-- Per day and city: distinct acting users and located rows.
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
located AS (
    SELECT f.*, (CASE f.event_type WHEN 'message' THEN f.event.message_from WHEN 'reaction' THEN f.event.reaction_from WHEN 'subscription' THEN f.event."user" END) AS actor, nc.zone_id, nc.city, nc.timezone
    FROM feed_events f JOIN nc ON nc.lat = f.lat AND nc.lon = f.lon
)
SELECT date, zone_id, count(DISTINCT actor) AS active_users, count(*) AS events
FROM located WHERE actor IS NOT NULL
GROUP BY date, zone_id
