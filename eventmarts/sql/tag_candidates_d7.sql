-- Unverified tags used by at least 100 distinct authors in [2022-05-25, 2022-05-31].
WITH pairs AS (
    SELECT unnest(event.tags) AS tag, event.message_from AS user_id
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
      AND event.message_from IS NOT NULL
)
SELECT tag, count(DISTINCT user_id) AS suggested_count
FROM pairs
WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
GROUP BY tag
HAVING count(DISTINCT user_id) >= 100
