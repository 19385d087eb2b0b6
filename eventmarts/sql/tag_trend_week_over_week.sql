-- Tag uses and authors in [2022-05-25, 2022-05-31] against [2022-05-18, 2022-05-24].
WITH t AS (
    SELECT date, unnest(event.tags) AS tag, event.message_from AS author
    FROM feed_events
    WHERE event_type = 'message' AND date BETWEEN DATE '2022-05-18' AND DATE '2022-05-31'
)
SELECT tag,
       count_if(date >= DATE '2022-05-25') AS uses_this_week,
       count_if(date < DATE '2022-05-25') AS uses_prev_week,
       count(DISTINCT CASE WHEN date >= DATE '2022-05-25' THEN author END) AS authors_this_week,
       count(DISTINCT CASE WHEN date < DATE '2022-05-25' THEN author END) AS authors_prev_week
FROM t WHERE tag IS NOT NULL
GROUP BY tag
