-- The leading city by messages, likes, subscriptions and registrations (ties to the lowest id).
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
per_city AS (
    SELECT zone_id, max(city) AS city,
           count_if(event_type = 'message') AS messages,
           count_if(event_type = 'reaction' AND event.reaction_type = 'like') AS likes,
           count_if(event_type = 'subscription') AS subscriptions
    FROM located GROUP BY zone_id
),
rc AS (SELECT zone_id, count(*) AS registrations FROM regs GROUP BY zone_id),
t AS (SELECT p.*, coalesce(r.registrations, 0) AS registrations FROM per_city p LEFT JOIN rc r USING (zone_id)),
long AS (
    SELECT 'messages' AS metric, zone_id, city, messages AS value FROM t
    UNION ALL SELECT 'likes', zone_id, city, likes FROM t
    UNION ALL SELECT 'subscriptions', zone_id, city, subscriptions FROM t
    UNION ALL SELECT 'registrations', zone_id, city, registrations FROM t
)
SELECT metric, zone_id, city, CAST(value AS BIGINT) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, zone_id) AS rn FROM long
) WHERE rn = 1
