-- Every rejected unit of the four tables: bad JSON messages and records or rows with a bad event time.
WITH m AS (
    SELECT 'access_json' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM access_batches
    UNION ALL SELECT 'cache_json' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM cache_messages
    UNION ALL SELECT 'wordpress' AS feed, msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM site_snapshots),
good AS (SELECT * FROM m WHERE jt = 'OBJECT' OR (feed = 'access_json' AND jt = 'ARRAY')),
recs AS (
    SELECT feed, msg_offset, year, month, day, json,
           unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(json, '$[*]') ELSE [json::JSON] END) AS rec
    FROM good),
timed AS (SELECT *, json_extract_string(rec, '$.event_time_iso8601') AS et FROM recs)
SELECT feed, msg_offset, CAST(NULL AS VARCHAR) AS record_uniq, json AS payload, 'bad_json' AS reason,
       'year=' || year || '/month=' || month || '/day=' || day AS folder
FROM m WHERE NOT (jt = 'OBJECT' OR (feed = 'access_json' AND jt = 'ARRAY')) OR jt IS NULL
UNION ALL
SELECT feed, msg_offset, NULL, json, 'bad_event_time', 'year=' || year || '/month=' || month || '/day=' || day
FROM timed WHERE et IS NULL OR NOT coalesce((regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') AND try_strptime(substr(et, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL), false)
UNION ALL
SELECT feed, CAST(NULL AS BIGINT), record_uniq, request_time, 'bad_event_time',
       'year=' || year || '/month=' || month || '/day=' || day || '/hour=' || hour
FROM server_logs
WHERE feed IN ('apache_2g', 'apache_4g', 'iis6', 'iis7')
  AND (request_time IS NULL OR NOT coalesce((regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(request_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false))
