-- Posts, comments and users per site and day with their change since the previous snapshot day.
SELECT url, day, posts, comments, users,
       CAST(posts - lag(posts) OVER w AS INTEGER) AS posts_delta,
       CAST(comments - lag(comments) OVER w AS INTEGER) AS comments_delta,
       CAST(users - lag(users) OVER w AS INTEGER) AS users_delta
FROM (SELECT url, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, number_posts AS posts,
             number_comments AS comments, number_users AS users FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, CAST(event_time - INTERVAL 7 HOUR AS DATE)
                               ORDER BY event_time DESC, msg_offset DESC) = 1))
WINDOW w AS (PARTITION BY url ORDER BY day)
