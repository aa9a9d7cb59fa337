-- Per access feed, event hours between its first and last hour with no good row.
WITH h AS (SELECT DISTINCT feed, date_trunc('hour', event_time) AS hour FROM fr),
spans AS (SELECT feed, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY feed),
grid AS (SELECT feed, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT feed, hour, strftime(hour - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id
FROM grid ANTI JOIN h USING (feed, hour)
