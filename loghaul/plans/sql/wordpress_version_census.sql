-- Sites per day and WordPress version, from each site's last snapshot of the day.
SELECT CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, version, count(*) AS sites
FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, CAST(event_time - INTERVAL 7 HOUR AS DATE)
                               ORDER BY event_time DESC, msg_offset DESC) = 1) GROUP BY ALL
