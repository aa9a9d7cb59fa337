-- Server rows with a valid request time, one per record id (rows without an id all kept).
WITH rows AS (
    SELECT record_uniq,
        CASE feed WHEN 'apache_2g' THEN '2gh-linux' WHEN 'apache_4g' THEN '4gh-linux'
                  WHEN 'iis6' THEN '2gh-windows' WHEN 'iis7' THEN '4gh-windows' END AS product,
        customer_id AS account_id, server_name AS hostname, client_ip,
        try_strptime(request_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR AS event_time,
        method,
        CASE feed WHEN 'iis6' THEN uri_stem || uri_query
                  WHEN 'iis7' THEN 'http://' || site_name || uri_stem || uri_query
                  ELSE 'http://' || uri_stem || uri_query END AS uri_request,
        http_version, status AS response_code, bytes_sent AS response_size, referrer, user_agent
    FROM server_logs
    WHERE feed IN ('apache_2g', 'apache_4g', 'iis6', 'iis7')
      AND regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
      AND try_strptime(request_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
kept AS (
    SELECT * FROM rows WHERE record_uniq IS NULL
    UNION ALL
    SELECT * FROM rows WHERE record_uniq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_uniq ORDER BY event_time) = 1)
SELECT *, strftime(event_time - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id FROM kept
