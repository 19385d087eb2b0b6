-- Rows written per reference table for the snapshot of 2022-05-31.
SELECT 'users' AS table_name, DATE '2022-05-31' AS snapshot_date, count(*) AS row_count FROM users
UNION ALL SELECT 'channels', DATE '2022-05-31', count(*) FROM channels
UNION ALL SELECT 'channel_admins', DATE '2022-05-31', count(*) FROM channel_admins
UNION ALL SELECT 'chat_groups', DATE '2022-05-31', count(*) FROM chat_groups
UNION ALL SELECT 'tags_verified', DATE '2022-05-31', count(*) FROM tags_verified
