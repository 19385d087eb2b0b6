-- Per tag over all messages: distinct authors, uses and first use.
WITH t AS (
    SELECT unnest(event.tags) AS tag, event.message_from AS author, ts
    FROM feed_events WHERE event_type = 'message'
)
SELECT tag, count(DISTINCT author) AS authors, count(*) AS uses, min(ts) AS first_ts
FROM t WHERE tag IS NOT NULL
GROUP BY tag
