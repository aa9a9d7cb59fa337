-- Per day from the first committed daily load to the wordpress_daily cursor: snapshots the daily load
-- reads from the previous day's folder, keeps, rejects and leaves out, and the site rows it writes.
WITH first_load AS (SELECT min(timezone('UTC', hour)) AS lo FROM load_ledger WHERE job = 'wordpress_daily'),
cursor AS (
    SELECT try_strptime(substr(trim(cursor_text), 1, 16), '%Y-%m-%d %H:%M')
           - to_minutes((CASE WHEN substr(trim(cursor_text), 18, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(trim(cursor_text), 19, 2) AS INTEGER) * 60
                           + CAST(substr(trim(cursor_text), 21, 2) AS INTEGER))) AS hi
    FROM hour_cursors WHERE cursor_name = 'wordpress_daily'),
days AS (
    SELECT unnest(range(date_trunc('day', lo - INTERVAL 7 HOUR) + INTERVAL 7 HOUR, hi, INTERVAL 1 DAY)) AS d
    FROM first_load, cursor),
read AS (
    SELECT make_date(year, month, day) AS folder, count(*) AS snapshots_read
    FROM site_snapshots GROUP BY 1),
decoded AS (SELECT make_date(year, month, day) AS folder, * FROM snaps),
rejected AS (
    SELECT folder, count(*) AS rejected FROM (
        SELECT make_date(year, month, day) AS folder FROM site_snapshots
        WHERE json IS NULL OR NOT json_valid(json) OR json_type(json) <> 'OBJECT'
        UNION ALL SELECT folder FROM decoded WHERE event_time IS NULL) GROUP BY folder),
kept AS (
    SELECT days.d, count(*) AS loaded,
           sum(CASE plugins_shape WHEN 'array' THEN json_array_length(plugins) WHEN 'empty' THEN 0 ELSE 1 END)
               AS site_rows
    FROM days JOIN decoded ON decoded.folder = CAST(days.d - INTERVAL 7 HOUR AS DATE) - INTERVAL 1 DAY
    WHERE decoded.event_time >= days.d AND decoded.event_time < days.d + INTERVAL 1 DAY
    GROUP BY days.d)
SELECT strftime(days.d - INTERVAL 7 HOUR, '%Y%m%d') AS job_id,
       coalesce(read.snapshots_read, 0) AS snapshots_read, coalesce(kept.loaded, 0) AS loaded,
       coalesce(rejected.rejected, 0) AS rejected,
       coalesce(read.snapshots_read, 0) - coalesce(kept.loaded, 0) - coalesce(rejected.rejected, 0) AS out_of_window,
       CAST(coalesce(kept.site_rows, 0) AS BIGINT) AS site_rows,
       coalesce(read.snapshots_read, 0) = 0 AS input_missing,
       CASE WHEN coalesce(read.snapshots_read, 0) = 0 THEN 'missing'
            WHEN coalesce(rejected.rejected, 0) > 0 THEN 'rejects' ELSE 'ok' END AS status
FROM days
LEFT JOIN read ON read.folder = CAST(days.d - INTERVAL 7 HOUR AS DATE) - INTERVAL 1 DAY
LEFT JOIN rejected ON rejected.folder = CAST(days.d - INTERVAL 7 HOUR AS DATE) - INTERVAL 1 DAY
LEFT JOIN kept ON kept.d = days.d
