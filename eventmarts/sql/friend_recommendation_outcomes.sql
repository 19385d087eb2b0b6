-- Per Monday: pairs recommended as of the day before, pairs new among them, and pairs that wrote to each other that week.
WITH runs AS (
    SELECT DATE '2022-03-07' + (7 * i)::INTEGER AS run_date FROM range(12) t(i)
),
lm AS (
    SELECT event.message_from AS user_id, ts, event.message_id AS message_id,
           min(struct_pack(d := date, la := lat, lo := lon)) AS p
    FROM feed_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY 1, 2, 3
),
last_msg AS (
    SELECT * FROM (
        SELECT run_date, user_id, p.la AS lat, p.lo AS lon,
               row_number() OVER (PARTITION BY run_date, user_id ORDER BY ts DESC, message_id DESC NULLS LAST) AS rn
        FROM runs JOIN lm ON lm.p.d < run_date
    ) WHERE rn = 1
),
near AS (
    SELECT a.run_date, a.user_id AS a, b.user_id AS b
    FROM last_msg a JOIN last_msg b ON a.run_date = b.run_date AND a.user_id < b.user_id
    WHERE 2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 1.0
),
subs AS (
    SELECT DISTINCT event."user" AS user_id, event.subscription_channel AS channel_id, date FROM feed_events
    WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
),
wrote AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS a, greatest(event.message_from, event.message_to) AS b, date
    FROM feed_events WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
recs AS (
    SELECT DISTINCT n.run_date, n.a, n.b FROM near n
    JOIN subs s ON s.user_id = n.a AND s.date < n.run_date
    JOIN subs t ON t.user_id = n.b AND t.channel_id = s.channel_id AND t.date < n.run_date
    WHERE NOT EXISTS (SELECT 1 FROM wrote w WHERE w.a = n.a AND w.b = n.b AND w.date < n.run_date)
)
SELECT u.run_date, count(r.a) AS recommended,
       count(r.a) FILTER (WHERE NOT EXISTS (SELECT 1 FROM recs e WHERE e.a = r.a AND e.b = r.b AND e.run_date < r.run_date)) AS new_pairs,
       count(r.a) FILTER (WHERE EXISTS (SELECT 1 FROM wrote w WHERE w.a = r.a AND w.b = r.b AND w.date BETWEEN r.run_date AND r.run_date + 6)) AS contacted
FROM runs u LEFT JOIN recs r ON r.run_date = u.run_date GROUP BY u.run_date
