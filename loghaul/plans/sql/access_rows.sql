-- Every good access row of the six feeds, labelled with its own event hour (DuckDB).
-- Zone-less times are read in UTC-07:00; instants are returned as UTC timestamps.
WITH msgs AS (
    SELECT 'access_json' AS feed, json,
           CASE WHEN json_valid(json) THEN json_type(json) END AS jt
    FROM access_batches
    UNION ALL
    SELECT 'cache_json', json, CASE WHEN json_valid(json) THEN json_type(json) END
    FROM cache_messages
),
recs AS (
    SELECT feed, unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(json, '$[*]') ELSE [json::JSON] END) AS rec
    FROM msgs
    WHERE (feed = 'access_json' AND jt IN ('ARRAY', 'OBJECT')) OR (feed = 'cache_json' AND jt = 'OBJECT')
),
json_text AS (
    SELECT
        json_extract_string(rec, '$.prnm') AS product,
        json_extract_string(rec, CASE WHEN feed = 'access_json' THEN '$.cid' ELSE '$.xid' END) AS account_id,
        json_extract_string(rec, '$.fqdn') AS hostname,
        json_extract_string(rec, '$.uip') AS client_ip,
        json_extract_string(rec, '$.event_time_iso8601') AS t,
        json_extract_string(rec, '$.http_method') AS method,
        json_extract_string(rec, '$.dl') AS uri_request,
        json_extract_string(rec, '$.http_ver') AS http_version,
        json_extract_string(rec, '$.res_code') AS res_code,
        json_extract_string(rec, '$.res_size') AS res_size,
        json_extract_string(rec, '$.dr') AS referrer,
        json_extract_string(rec, CASE WHEN feed = 'access_json' THEN '$.us' ELSE '$.ua' END) AS user_agent,
        json_extract_string(rec, '$.duration') AS duration,
        json_extract_string(rec, '$.residual') AS additional
    FROM recs
),
json_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
        THEN try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS base,
        regexp_extract(t, '\.(\d{1,9})', 1) AS frac,
        regexp_extract(t, '(Z|[+-]\d{2}:\d{2})$', 1) AS zone
    FROM json_text
),
json_rows AS (
    SELECT product, account_id, hostname, client_ip,
        base - to_minutes(CASE WHEN zone = '' THEN -420 WHEN zone = 'Z' THEN 0
                          ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                               * (CAST(substr(zone, 2, 2) AS INTEGER) * 60 + CAST(substr(zone, 5, 2) AS INTEGER)) END)
             + to_milliseconds(CASE WHEN frac = '' THEN 0 ELSE CAST(rpad(substr(frac, 1, 3), 3, '0') AS INTEGER) END)
            AS event_time,
        method, uri_request, http_version,
        try_cast(trunc(try_cast(res_code AS DECIMAL(38, 18))) AS INTEGER) AS response_code,
        try_cast(trunc(try_cast(res_size AS DECIMAL(38, 18))) AS BIGINT) AS response_size,
        referrer, user_agent,
        try_cast(trunc(try_cast(duration AS DECIMAL(38, 18))) AS BIGINT) AS request_duration,
        additional
    FROM json_parsed
    WHERE base IS NOT NULL
),
server_rows AS (
    SELECT
        CASE feed WHEN 'apache_2g' THEN '2gh-linux' WHEN 'apache_4g' THEN '4gh-linux'
                  WHEN 'iis6' THEN '2gh-windows' WHEN 'iis7' THEN '4gh-windows' END AS product,
        customer_id AS account_id, server_name AS hostname, client_ip,
        CASE WHEN regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN try_strptime(request_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR END AS event_time,
        method,
        CASE feed WHEN 'iis6' THEN uri_stem || uri_query
                  WHEN 'iis7' THEN 'http://' || site_name || uri_stem || uri_query
                  ELSE 'http://' || uri_stem || uri_query END AS uri_request,
        http_version, status AS response_code, bytes_sent AS response_size, referrer, user_agent,
        CAST(NULL AS BIGINT) AS request_duration, CAST(NULL AS VARCHAR) AS additional
    FROM server_logs
    WHERE feed IN ('apache_2g', 'apache_4g', 'iis6', 'iis7')
)
SELECT *, strftime(event_time - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id
FROM (SELECT * FROM json_rows UNION ALL SELECT * FROM server_rows WHERE event_time IS NOT NULL)
