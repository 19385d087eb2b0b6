-- Of the users first seen in a (Monday) week, how many are active in each later week.
WITH a AS (
    SELECT DISTINCT CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from WHEN 'subscription' THEN event."user" END AS user_id, CAST(date_trunc('week', date) AS DATE) AS week
    FROM feed_events
),
w AS (SELECT * FROM a WHERE user_id IS NOT NULL),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS weeks_since,
       s.cohort_size, count(*) AS active_users
FROM w JOIN cohort c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, weeks_since, s.cohort_size
