-- Per month, Monday week and city: located rows by type and registrations, with month totals.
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
weekly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week, zone_id,
           count_if(event_type = 'message') AS week_message, count_if(event_type = 'reaction') AS week_reaction,
           count_if(event_type = 'subscription') AS week_subscription
    FROM located GROUP BY 1, 2, 3
),
wreg AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week, zone_id,
           count(*) AS week_user
    FROM regs GROUP BY 1, 2, 3
),
j AS (
    SELECT w.*, coalesce(r.week_user, 0) AS week_user
    FROM weekly w LEFT JOIN wreg r ON r.month = w.month AND r.week = w.week AND r.zone_id = w.zone_id
)
SELECT month, week, zone_id, week_message, week_reaction, week_subscription, CAST(week_user AS BIGINT) AS week_user,
       CAST(sum(week_message) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_message,
       CAST(sum(week_reaction) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_reaction,
       CAST(sum(week_subscription) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_subscription,
       CAST(sum(week_user) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_user
FROM j
