-- Per month: activity of each region, of each country and of all, with distinct users on each level.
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
    WHERE f.date <= DATE '2022-05-31'
),
regs AS (
    SELECT * FROM (
        SELECT actor AS user_id, ts AS reg_ts, date, zone_id, city,
               row_number() OVER (PARTITION BY actor ORDER BY ts, zone_id) AS rn
        FROM located WHERE actor IS NOT NULL
    ) WHERE rn = 1
),
rows AS (
    SELECT date_trunc('month', l.date)::DATE AS month, r.country, r.region, l.event_type, l.actor
    FROM (
        SELECT event_type, date, zone_id, actor FROM located
        UNION ALL SELECT 'registration', date, zone_id, NULL FROM regs
    ) l LEFT JOIN city_regions r ON r.city_id = l.zone_id
),
levels AS (
    SELECT 'region' AS level, * FROM rows
    UNION ALL SELECT 'country', month, country, NULL, event_type, actor FROM rows
    UNION ALL SELECT 'all', month, NULL, NULL, event_type, actor FROM rows
)
SELECT month, level, country, region, count_if(event_type = 'message') AS messages, count_if(event_type = 'reaction') AS reactions,
       count_if(event_type = 'subscription') AS subscriptions, count_if(event_type = 'registration') AS registrations,
       count(DISTINCT actor) AS active_users
FROM levels GROUP BY month, level, country, region
