-- Each committed hourly load next to the rows its hour's load gives now.
WITH assigned AS (
    SELECT fr.*, date_trunc('hour', fr.event_time) AS h FROM fr
    WHERE CASE WHEN fr.feed IN ('access_json', 'cache_json')
                    THEN make_date(fr.year, fr.month, fr.day) = CAST(date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR AS DATE)
               WHEN fr.feed = 'iis6'
                    THEN make_timestamp(fr.year, fr.month, fr.day, fr.hour, 0, 0) + INTERVAL 1 DAY
                         = date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR
               ELSE make_timestamp(fr.year, fr.month, fr.day, fr.hour, 0, 0) = date_trunc('hour', fr.event_time) - INTERVAL 7 HOUR
          END),
counts AS (SELECT h, count(*) AS n FROM assigned GROUP BY h)
SELECT l.run_id, l.hour, l.job_id, l.n_rows AS ledger_rows, coalesce(c.n, 0) AS current_rows,
       coalesce(c.n, 0) - l.n_rows AS difference
FROM load_ledger l LEFT JOIN counts c ON c.h = timezone('UTC', l.hour)
WHERE l.job = 'access_hourly'
