-- Sites, posts and comments per database host and day (last snapshot of each site and day).
SELECT database_host, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, count(*) AS sites,
       CAST(coalesce(sum(number_posts), 0) AS BIGINT) AS posts, CAST(coalesce(sum(number_comments), 0) AS BIGINT) AS comments
FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, CAST(event_time - INTERVAL 7 HOUR AS DATE)
                               ORDER BY event_time DESC, msg_offset DESC) = 1) GROUP BY ALL
