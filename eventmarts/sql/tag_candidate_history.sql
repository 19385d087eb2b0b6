-- The 7-day verification candidates (threshold 100) for every run date of May 2022.
WITH days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2022-05-01', DATE '2022-05-31', INTERVAL 1 DAY) AS g(d)
),
pairs AS (
    SELECT DISTINCT date, tag, user_id FROM (
        SELECT date, unnest(event.tags) AS tag, event.message_from AS user_id
        FROM feed_events
        WHERE event_type = 'message' AND event.message_from IS NOT NULL
    ) WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag FROM tags_verified WHERE tag IS NOT NULL)
)
SELECT d.run_date AS date, p.tag, count(DISTINCT p.user_id) AS suggested_count
FROM days d JOIN pairs p ON p.date BETWEEN d.run_date - 6 AND d.run_date
GROUP BY d.run_date, p.tag
HAVING count(DISTINCT p.user_id) >= 100
