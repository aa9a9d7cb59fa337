-- Top-level keys of decoded records that no mapping reads, per table.
WITH m AS (
    SELECT 'access_batches' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM access_batches
    UNION ALL SELECT 'cache_messages' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM cache_messages
    UNION ALL SELECT 'site_snapshots' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM site_snapshots),
recs AS (
    SELECT feed, unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(json, '$[*]') ELSE [json::JSON] END) AS rec
    FROM m WHERE jt = 'OBJECT' OR (feed = 'access_batches' AND jt = 'ARRAY')),
record_keys AS (
    SELECT feed, unnest(json_keys(rec)) AS k FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT feed AS table_name, k AS json_key, count(*) AS records
FROM record_keys
WHERE NOT list_contains(CASE feed WHEN 'access_batches' THEN ['prnm', 'cid', 'fqdn', 'uip', 'event_time_iso8601', 'http_method', 'dl', 'http_ver', 'res_code', 'res_size', 'dr', 'us', 'duration', 'residual']
                                  WHEN 'cache_messages' THEN ['prnm', 'xid', 'fqdn', 'uip', 'event_time_iso8601', 'http_method', 'dl', 'http_ver', 'res_code', 'res_size', 'dr', 'ua', 'duration', 'residual'] ELSE ['prnm', 'fqdn', 'event_time_iso8601', 'db_host', 'db_name', 'db_port', 'db_socket', 'db_version', 'last_post', 'num_comments', 'num_posts', 'num_users', 'options_table', 'plugins', 'theme', 'url', 'version'] END, k)
GROUP BY ALL
