-- Plugins added to or removed from each site between consecutive snapshot days.
WITH entries AS (
    SELECT msg_offset, url, event_time,
           unnest(CASE plugins_shape WHEN 'array' THEN json_extract(plugins, '$[*]') ELSE [plugins] END) AS e
    FROM snaps WHERE plugins_shape IN ('array', 'object')),
plugin_rows AS (
    SELECT msg_offset, url, event_time, k AS pnum, e ->> k AS pname
    FROM (SELECT msg_offset, url, event_time, e, unnest(json_keys(e)) AS k FROM entries)),
latest_day AS (
    SELECT url, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, msg_offset FROM snaps
    WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, CAST(event_time - INTERVAL 7 HOUR AS DATE)
                               ORDER BY event_time DESC, msg_offset DESC) = 1),
sets AS (SELECT msg_offset, list_distinct(list(pname) FILTER (WHERE pname IS NOT NULL)) AS s
         FROM plugin_rows GROUP BY msg_offset),
daily AS (SELECT url, day, coalesce(s, []) AS s FROM latest_day LEFT JOIN sets USING (msg_offset)),
paired AS (SELECT url, day, s, lag(s) OVER (PARTITION BY url ORDER BY day) AS p FROM daily)
SELECT url, day, unnest(list_filter(s, lambda x: NOT list_contains(p, x))) AS pname, 'added' AS change
FROM paired WHERE p IS NOT NULL
UNION ALL
SELECT url, day, unnest(list_filter(p, lambda x: NOT list_contains(s, x))), 'removed'
FROM paired WHERE p IS NOT NULL
