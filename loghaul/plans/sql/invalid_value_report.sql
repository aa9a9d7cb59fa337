-- Per feed and field: present values that fail their cast, and all present values.
WITH m AS (
    SELECT 'access_json' AS feed, json, year, month, day, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM access_batches
    UNION ALL SELECT 'cache_json' AS feed, json, year, month, day, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM cache_messages
    UNION ALL SELECT 'wordpress' AS feed, json, year, month, day, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM site_snapshots),
recs AS (
    SELECT feed, unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(json, '$[*]') ELSE [json::JSON] END) AS rec
    FROM m WHERE jt = 'OBJECT' OR (feed = 'access_json' AND jt = 'ARRAY')),
checks AS (
    SELECT feed, 'res_code' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS INTEGER) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.res_code') AS v FROM recs WHERE feed IN ('access_json', 'cache_json'))
    UNION ALL SELECT feed, 'res_size' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS BIGINT) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.res_size') AS v FROM recs WHERE feed IN ('access_json', 'cache_json'))
    UNION ALL SELECT feed, 'duration' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS BIGINT) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.duration') AS v FROM recs WHERE feed IN ('access_json', 'cache_json'))
    UNION ALL SELECT feed, 'event_time_iso8601' AS field, v, coalesce((regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') AND try_strptime(substr(v, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL), false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.event_time_iso8601') AS v FROM recs WHERE feed IN ('access_json', 'cache_json'))
    UNION ALL SELECT feed, 'event_time_iso8601' AS field, v, coalesce((regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') AND try_strptime(substr(v, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL), false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.event_time_iso8601') AS v FROM recs WHERE feed = 'wordpress')
    UNION ALL SELECT feed, 'last_post' AS field, v, coalesce((regexp_full_match(v, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') AND try_strptime(substr(v, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL), false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.last_post') AS v FROM recs WHERE feed = 'wordpress')
    UNION ALL SELECT feed, 'num_comments' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS INTEGER) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.num_comments') AS v FROM recs WHERE feed = 'wordpress')
    UNION ALL SELECT feed, 'num_posts' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS INTEGER) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.num_posts') AS v FROM recs WHERE feed = 'wordpress')
    UNION ALL SELECT feed, 'num_users' AS field, v, coalesce(try_cast(trunc(try_cast(v AS DECIMAL(38, 18))) AS INTEGER) IS NOT NULL, false) AS ok
    FROM (SELECT feed, json_extract_string(rec, '$.num_users') AS v FROM recs WHERE feed = 'wordpress')
    UNION ALL SELECT feed, 'request_time', request_time, coalesce((regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(request_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) FROM server_logs)
SELECT feed, field, count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS invalid, count(v) AS present
FROM checks GROUP BY feed, field HAVING count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) > 0
