-- Per feed and hour from the access_reprocess cursor to the access_hourly cursor: units the hourly load
-- reads from the feed's folder (records plus bad messages, or rows), keeps, rejects and leaves out.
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
          END),
hours AS (SELECT unnest(range(lo, hi, INTERVAL 1 HOUR)) AS t FROM span),
feeds AS (SELECT unnest(['access_json', 'cache_json', 'apache_2g', 'apache_4g', 'iis6', 'iis7']) AS feed),
grid AS (
    SELECT feed, t,
           CAST(t - INTERVAL 7 HOUR AS DATE) - CASE WHEN feed = 'iis6' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS fdate,
           CASE WHEN feed IN ('access_json', 'cache_json') THEN -1 ELSE hour(t - INTERVAL 7 HOUR) END AS fhour
    FROM hours, feeds),
m AS (
    SELECT 'access_json' AS feed, json, year, month, day, CASE WHEN json_valid(json) THEN json_type(json) END AS jt
    FROM access_batches
    UNION ALL
    SELECT 'cache_json', json, year, month, day, CASE WHEN json_valid(json) THEN json_type(json) END FROM cache_messages),
recs AS (
    SELECT feed, year, month, day,
           unnest(CASE WHEN jt = 'ARRAY' THEN json_extract(json, '$[*]') ELSE [json::JSON] END) AS rec
    FROM m WHERE jt = 'OBJECT' OR (feed = 'access_json' AND jt = 'ARRAY')),
units AS (
    SELECT feed, make_date(year, month, day) AS fdate, -1 AS fhour,
           CASE WHEN coalesce(regexp_full_match(json_extract_string(rec, '$.event_time_iso8601'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') AND try_strptime(substr(json_extract_string(rec, '$.event_time_iso8601'), 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 0 ELSE 1 END AS bad
    FROM recs
    UNION ALL
    SELECT feed, make_date(year, month, day), -1, 1 FROM m
    WHERE jt IS NULL OR NOT (jt = 'OBJECT' OR (feed = 'access_json' AND jt = 'ARRAY'))
    UNION ALL
    SELECT feed, make_date(year, month, day), hour, CASE WHEN coalesce(regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') AND try_strptime(request_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 0 ELSE 1 END
    FROM server_logs WHERE feed IN ('apache_2g', 'apache_4g', 'iis6', 'iis7')),
per_folder AS (SELECT feed, fdate, fhour, count(*) AS rows_read, sum(bad) AS rejected FROM units GROUP BY ALL),
present AS (
    SELECT DISTINCT 'access_json' AS feed, make_date(year, month, day) AS fdate, -1 AS fhour FROM access_batches
    UNION SELECT DISTINCT 'cache_json', make_date(year, month, day), -1 FROM cache_messages
    UNION SELECT DISTINCT feed, make_date(year, month, day), hour FROM server_logs),
loaded AS (SELECT feed, h AS t, count(*) AS loaded FROM assigned GROUP BY ALL),
joined AS (
    SELECT g.feed, g.t, coalesce(p.rows_read, 0) AS rows_read, coalesce(l.loaded, 0) AS loaded,
           CAST(coalesce(p.rejected, 0) AS BIGINT) AS rejected, pr.feed IS NULL AS input_missing
    FROM grid g
    LEFT JOIN per_folder p ON p.feed = g.feed AND p.fdate = g.fdate AND p.fhour = g.fhour
    LEFT JOIN present pr ON pr.feed = g.feed AND pr.fdate = g.fdate AND pr.fhour = g.fhour
    LEFT JOIN loaded l ON l.feed = g.feed AND l.t = g.t)
SELECT feed, strftime(t - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id, rows_read, loaded, rejected,
       rows_read - loaded - rejected AS out_of_window, input_missing,
       CASE WHEN input_missing THEN 'missing' WHEN rejected > 0 THEN 'rejects' ELSE 'ok' END AS status
FROM joined
