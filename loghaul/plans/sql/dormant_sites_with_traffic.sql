-- Stale current sites that still receive requests, with totals over all days.
WITH sites AS (SELECT url, lower(regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/?:]*)', 1)) AS host FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1)),
per_host AS (
    SELECT lower(regexp_extract(regexp_replace(uri_request, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/?:]*)', 1)) AS host, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day,
           count(*) AS requests, sum(response_size) AS bytes
    FROM r WHERE uri_request IS NOT NULL GROUP BY ALL),
traffic AS (SELECT url, day, requests, CAST(bytes AS BIGINT) AS bytes FROM sites JOIN per_host USING (host)),
stale AS (
    SELECT url, CAST(CASE WHEN last_post IS NOT NULL THEN floor(epoch(event_time - last_post) / 86400) END AS INTEGER)
               AS days_since_post
    FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1) WHERE last_post IS NULL OR last_post < event_time - INTERVAL 365 DAY)
SELECT url, days_since_post, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM stale JOIN traffic USING (url) GROUP BY url, days_since_post HAVING sum(requests) >= 1
