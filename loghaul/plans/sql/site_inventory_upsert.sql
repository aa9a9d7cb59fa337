-- One row per site: its latest snapshot (greatest event time, then message offset).
SELECT url, hostname, event_time, version, theme, database_host, database_name, database_version, number_posts,
       number_comments, number_users, last_post, plugin_count, msg_offset
FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1)
