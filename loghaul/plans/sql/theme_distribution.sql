-- Current sites per theme, compared trimmed and lower-cased; blank and null are one group.
SELECT nullif(lower(regexp_replace(theme, '^\s+|\s+$', '', 'g')), '') AS theme, count(*) AS sites
FROM (SELECT * FROM snaps WHERE url IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1) GROUP BY 1
