-- Non-adjacent pairs sharing at least three private-message contacts in [2022-05-25, 2022-05-31] (brute force).
WITH e AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS a, greatest(event.message_from, event.message_to) AS b
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL AND event.message_from <> event.message_to
),
adj AS (SELECT a AS x, b AS c FROM e UNION ALL SELECT b AS x, a AS c FROM e)
SELECT p.x AS user_left, q.x AS user_right, count(*) AS common_contacts
FROM adj p JOIN adj q ON p.c = q.c AND p.x < q.x
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.a = p.x AND e.b = q.x)
GROUP BY p.x, q.x
HAVING count(*) >= 3
