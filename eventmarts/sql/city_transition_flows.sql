-- Consecutive visits per ordered city pair, and distinct users making them.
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
marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> zone_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, message_id ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM (SELECT *, lag(zone_id) OVER (PARTITION BY user_id ORDER BY ts, message_id) AS prev FROM lm)
),
v0 AS (
    SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, max(zone_id) AS zone_id, max(city) AS city,
           min(ts) AS first_ts, max(ts) AS last_ts, min(date) AS first_date, max(date) AS last_date
    FROM marked GROUP BY user_id, visit_no
),
visits AS (
    SELECT v.*, CAST(coalesce(datediff('day', v.first_date, n.first_date), datediff('day', v.first_date, v.last_date) + 1) AS BIGINT) AS length_days
    FROM v0 v LEFT JOIN v0 n ON n.user_id = v.user_id AND n.visit_no = v.visit_no + 1
),
home AS (
    SELECT user_id, zone_id, city, length_days FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY visit_no DESC) AS rn
        FROM visits WHERE length_days > 27
    ) WHERE rn = 1
)
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS transitions, count(DISTINCT a.user_id) AS users
FROM visits a JOIN visits b ON b.user_id = a.user_id AND b.visit_no = a.visit_no + 1
GROUP BY 1, 2
