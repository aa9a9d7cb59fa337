-- Distinct sites per day and plugin, and their share of the day's sites.
WITH entries AS (
    SELECT msg_offset, url, event_time,
           unnest(CASE plugins_shape WHEN 'array' THEN json_extract(plugins, '$[*]') ELSE [plugins] END) AS e
    FROM snaps WHERE plugins_shape IN ('array', 'object')),
plugin_rows AS (
    SELECT msg_offset, url, event_time, k AS pnum, e ->> k AS pname
    FROM (SELECT msg_offset, url, event_time, e, unnest(json_keys(e)) AS k FROM entries)),
per_plugin AS (
    SELECT CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, pname, count(DISTINCT url) AS sites
    FROM plugin_rows WHERE url IS NOT NULL AND event_time IS NOT NULL AND pname IS NOT NULL GROUP BY ALL),
per_day AS (
    SELECT CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, count(DISTINCT url) AS day_sites
    FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT day, pname, sites, sites / day_sites AS share FROM per_plugin JOIN per_day USING (day)
