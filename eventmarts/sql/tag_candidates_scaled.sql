-- Unverified tags used in [2022-05-25, 2022-05-31] by at least ceil(5% of the window's distinct authors).
WITH msgs AS (
    SELECT event.message_from AS user_id, event.tags AS tags FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-25' AND DATE '2022-05-31'
),
limit_ AS (
    SELECT CAST(greatest(1, ceil(0.05 * count(DISTINCT user_id))) AS BIGINT) AS threshold FROM msgs
),
pairs AS (
    SELECT unnest(tags) AS tag, user_id FROM msgs WHERE user_id IS NOT NULL
)
SELECT tag, count(DISTINCT user_id) AS suggested_count, (SELECT threshold FROM limit_) AS threshold
FROM pairs
WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
GROUP BY tag
HAVING count(DISTINCT user_id) >= (SELECT threshold FROM limit_)
