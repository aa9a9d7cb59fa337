-- Visits per account and client address split by 30 minutes of inactivity.
WITH ordered AS (
    SELECT account_id, client_ip, event_time, response_size,
           CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM r WHERE account_id IS NOT NULL AND client_ip IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, client_ip ORDER BY event_time)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY account_id, client_ip ORDER BY event_time, starts DESC
                                ROWS UNBOUNDED PRECEDING) AS session
    FROM ordered)
SELECT account_id, client_ip, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS requests, CAST(coalesce(sum(response_size), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY account_id, client_ip, session
