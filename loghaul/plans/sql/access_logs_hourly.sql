-- All six feeds (the hourly load) for the hour of the access_hourly cursor: rows of the feed's folder in that hour.
WITH hour_t AS (
    SELECT date_trunc('hour', try_strptime(substr(trim(cursor_text), 1, 16), '%Y-%m-%d %H:%M')
               - to_minutes((CASE WHEN substr(trim(cursor_text), 18, 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(substr(trim(cursor_text), 19, 2) AS INTEGER) * 60
                               + CAST(substr(trim(cursor_text), 21, 2) AS INTEGER)))) AS t
    FROM hour_cursors WHERE cursor_name = 'access_hourly'),
folders AS (
    SELECT t, t - INTERVAL 7 HOUR AS local_t, t - INTERVAL 7 HOUR - INTERVAL 1 DAY AS prev_local_t,
           strftime(t - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id FROM hour_t)
SELECT product, account_id, hostname, client_ip, event_time, method, uri_request, http_version, response_code, response_size, referrer, user_agent, request_duration, additional, f.job_id
FROM fr, folders f
WHERE ((fr.feed IN ('access_json', 'cache_json') AND fr.year = year(f.local_t) AND fr.month = month(f.local_t) AND fr.day = day(f.local_t)) OR (fr.feed IN ('apache_2g', 'apache_4g', 'iis7') AND fr.year = year(f.local_t) AND fr.month = month(f.local_t) AND fr.day = day(f.local_t) AND fr.hour = hour(f.local_t)) OR (fr.feed = 'iis6' AND fr.year = year(f.prev_local_t) AND fr.month = month(f.prev_local_t) AND fr.day = day(f.prev_local_t) AND fr.hour = hour(f.local_t)))
  AND fr.event_time >= f.t AND fr.event_time < f.t + INTERVAL 1 HOUR
