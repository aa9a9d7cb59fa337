-- Current sites per web server with their users and posts.
SELECT hostname, count(url) AS sites, CAST(coalesce(sum(number_users), 0) AS BIGINT) AS users,
       CAST(coalesce(sum(number_posts), 0) AS BIGINT) AS posts
FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1) GROUP BY hostname
