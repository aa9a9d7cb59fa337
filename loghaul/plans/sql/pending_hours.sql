-- Ended hours from the access_reprocess cursor to the access_hourly cursor with no ledger row.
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
hours AS (SELECT unnest(range(lo, hi, INTERVAL 1 HOUR)) AS h FROM span)
SELECT h AS hour, strftime(h - INTERVAL 7 HOUR, '%Y%m%d%H') AS job_id
FROM hours
WHERE h + INTERVAL 1 HOUR <= timezone('UTC', now())
  AND h NOT IN (SELECT timezone('UTC', hour) FROM load_ledger WHERE job = 'access_hourly')
