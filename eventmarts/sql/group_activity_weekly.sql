-- Per group chat and (Monday) week: messages and distinct authors.
SELECT event.message_group AS group_id, CAST(date_trunc('week', date) AS DATE) AS week,
       count(*) AS messages, count(DISTINCT event.message_from) AS authors
FROM feed_events
WHERE event_type = 'message' AND event.message_group IS NOT NULL
GROUP BY 1, 2
