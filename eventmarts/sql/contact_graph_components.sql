-- Connected components of the private-message graph up to 2022-05-31, by transitive closure.
WITH RECURSIVE e AS (
    SELECT DISTINCT least(event.message_from, event.message_to) AS a, greatest(event.message_from, event.message_to) AS b
    FROM feed_events
    WHERE event_type = 'message' AND date <= DATE '2022-05-31'
      AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL AND event.message_from <> event.message_to
),
adj AS (SELECT a AS x, b AS y FROM e UNION SELECT b AS x, a AS y FROM e),
reach(x, y) AS (
    SELECT DISTINCT x, x FROM adj
    UNION
    SELECT r.x, a.y FROM reach r JOIN adj a ON a.x = r.y
),
comp AS (SELECT x AS user_id, min(y) AS component_id FROM reach GROUP BY x)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
