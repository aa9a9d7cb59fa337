-- Server-log rows per feed by hours between event hour and folder hour.
WITH t AS (
    SELECT feed,
           make_timestamp(year, month, day, hour, 0, 0)
               + CASE WHEN feed = 'iis6' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS folder_hour,
           date_trunc('hour', CASE WHEN regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                                   THEN try_strptime(request_time, '%Y-%m-%d %H:%M:%S') END) AS event_hour
    FROM server_logs)
SELECT feed, CAST(date_diff('hour', event_hour, folder_hour) AS INTEGER) AS offset_hours, count(*) AS rows
FROM t WHERE event_hour IS NOT NULL GROUP BY ALL
