-- Per channel and day: first-time subscribers and the running count of distinct subscribers.
WITH firsts AS (
    SELECT event."user" AS user_id, event.subscription_channel AS channel_id, min(date) AS date
    FROM feed_events
    WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
    GROUP BY 1, 2
),
daily AS (SELECT channel_id, date, count(*) AS new_subscribers FROM firsts GROUP BY channel_id, date)
SELECT channel_id, date, new_subscribers,
       CAST(sum(new_subscribers) OVER (PARTITION BY channel_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_subscribers
FROM daily
