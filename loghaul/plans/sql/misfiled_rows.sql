-- Server-log rows filed under a folder hour other than their event hour (iis6 folders one day later).
WITH t AS (
    SELECT feed, record_uniq,
           make_timestamp(year, month, day, hour, 0, 0) + INTERVAL 7 HOUR
               + CASE WHEN feed = 'iis6' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS folder_hour,
           date_trunc('hour', CASE WHEN regexp_full_match(request_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                                   THEN try_strptime(request_time, '%Y-%m-%d %H:%M:%S') END) + INTERVAL 7 HOUR AS event_hour
    FROM server_logs)
SELECT feed, record_uniq, strftime(folder_hour - INTERVAL 7 HOUR, '%Y%m%d%H') AS folder_job_id,
       strftime(event_hour - INTERVAL 7 HOUR, '%Y%m%d%H') AS event_job_id,
       CAST(date_diff('hour', event_hour, folder_hour) AS INTEGER) AS offset_hours
FROM t WHERE event_hour IS NOT NULL AND folder_hour <> event_hour
