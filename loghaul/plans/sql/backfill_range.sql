-- Rows of the hourly loads from the access_reprocess cursor up to the access_hourly cursor.
WITH start_c AS (
    SELECT try_strptime(substr(trim(cursor_text), 1, 16), '%Y-%m-%d %H:%M')
           - to_minutes((CASE WHEN substr(trim(cursor_text), 18, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(trim(cursor_text), 19, 2) AS INTEGER) * 60
                           + CAST(substr(trim(cursor_text), 21, 2) AS INTEGER))) AS t
    FROM hour_cursors WHERE cursor_name = 'access_reprocess'),
end_c AS (
    SELECT try_strptime(substr(trim(cursor_text), 1, 16), '%Y-%m-%d %H:%M')
           - to_minutes((CASE WHEN substr(trim(cursor_text), 18, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(trim(cursor_text), 19, 2) AS INTEGER) * 60
                           + CAST(substr(trim(cursor_text), 21, 2) AS INTEGER))) AS t
    FROM hour_cursors WHERE cursor_name = 'access_hourly'),
span AS (SELECT date_trunc('hour', s.t) AS lo, e.t AS hi FROM start_c s, end_c e),
assigned AS (
    SELECT fr.*, date_trunc('hour', fr.event_time) AS h FROM fr
    WHERE CASE WHEN fr.feed IN ('access_json', 'cache_json')
                    THEN make_date(fr.year, fr.month, fr.day) = CAST(date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR AS DATE)
               WHEN fr.feed = 'iis6'
                    THEN make_timestamp(fr.year, fr.month, fr.day, fr.hour, 0, 0) + INTERVAL 1 DAY
                         = date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR
               ELSE make_timestamp(fr.year, fr.month, fr.day, fr.hour, 0, 0) = date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR
          END)
SELECT product, account_id, hostname, client_ip, event_time, method, uri_request, http_version, response_code, response_size, referrer, user_agent, request_duration, additional, strftime(h - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id
FROM assigned, span WHERE h >= lo AND h < hi
