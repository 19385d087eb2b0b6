-- Distinct valid raw rows whose ts falls on 2022-06-01.
WITH parsed AS (
    SELECT event_type, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.ts') END AS ts_text,
           json_valid(line) AND json_type(line) = 'OBJECT' AS is_object
    FROM raw_event_lines
),
valid AS (
    SELECT DISTINCT
        p.event_type,
        CAST(CAST(p.ts_text AS TIMESTAMP) AS DATE) AS date,
        CAST(p.ts_text AS TIMESTAMP) AS ts,
        TRY_CAST(json_extract(p.line, '$.lat') AS DOUBLE) AS lat,
        TRY_CAST(json_extract(p.line, '$.lon') AS DOUBLE) AS lon,
        TRY_CAST(json_extract(p.line, '$.event.message_id') AS BIGINT) AS message_id,
        TRY_CAST(json_extract(p.line, '$.event.message_from') AS BIGINT) AS message_from,
        TRY_CAST(json_extract(p.line, '$.event.message_to') AS BIGINT) AS message_to,
        TRY_CAST(json_extract(p.line, '$.event.message_channel_to') AS BIGINT) AS message_channel_to,
        TRY_CAST(json_extract(p.line, '$.event.message_group') AS BIGINT) AS message_group,
        json_extract_string(p.line, '$.event.message') AS message,
        from_json(json_extract(p.line, '$.event.tags'), '["VARCHAR"]') AS tags,
        TRY_CAST(json_extract(p.line, '$.event.reaction_from') AS BIGINT) AS reaction_from,
        json_extract_string(p.line, '$.event.reaction_type') AS reaction_type,
        TRY_CAST(json_extract(p.line, '$.event.user') AS BIGINT) AS "user",
        TRY_CAST(json_extract(p.line, '$.event.subscription_channel') AS BIGINT) AS subscription_channel
    FROM parsed p
    WHERE p.is_object AND p.ts_text IS NOT NULL
      AND regexp_full_match(p.ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(p.ts_text AS TIMESTAMP) IS NOT NULL
)
SELECT event_type, date, ts, lat, lon, message_id, message_from, message_to, message_channel_to, message_group, message, tags, reaction_from, reaction_type, "user", subscription_channel FROM valid WHERE date = DATE '2022-06-01'
