-- Per day: tag uses, uses of verified tags and their share.
WITH t AS (
    SELECT date, unnest(event.tags) AS tag FROM feed_events WHERE event_type = 'message'
),
v AS (SELECT DISTINCT tag FROM tags_verified WHERE tag IS NOT NULL)
SELECT date, count(*) AS tag_uses,
       count_if(tag IN (SELECT tag FROM v)) AS verified_uses,
       CAST(count_if(tag IN (SELECT tag FROM v)) AS DOUBLE) / count(*) AS verified_share
FROM t WHERE tag IS NOT NULL
GROUP BY date
