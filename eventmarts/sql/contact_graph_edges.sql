-- Undirected private-message pairs of [2022-05-25, 2022-05-31] with volume each way.
WITH pm AS (
    SELECT event.message_from AS f, event.message_to AS t, ts FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL AND event.message_from <> event.message_to
)
SELECT least(f, t) AS user_a, greatest(f, t) AS user_b,
       count_if(f < t) AS a_to_b, count_if(f > t) AS b_to_a, max(ts) AS last_ts
FROM pm GROUP BY least(f, t), greatest(f, t)
