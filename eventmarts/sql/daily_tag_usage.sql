-- Per day and tag: uses, distinct authors and distinct messages.
WITH t AS (
    SELECT date, unnest(event.tags) AS tag, event.message_from AS author, event.message_id AS message_id
    FROM feed_events WHERE event_type = 'message'
)
SELECT date, tag, count(*) AS uses, count(DISTINCT author) AS authors, count(DISTINCT message_id) AS messages
FROM t WHERE tag IS NOT NULL
GROUP BY date, tag
