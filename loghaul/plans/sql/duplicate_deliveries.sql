-- Message offsets delivered more than once, per table.
SELECT 'access_batches' AS table_name, msg_offset, count(*) AS copies FROM access_batches GROUP BY msg_offset HAVING count(*) > 1
UNION ALL
SELECT 'cache_messages', msg_offset, count(*) FROM cache_messages GROUP BY msg_offset HAVING count(*) > 1
UNION ALL
SELECT 'site_snapshots', msg_offset, count(*) FROM site_snapshots GROUP BY msg_offset HAVING count(*) > 1
