-- Distinct client addresses and requests per account and day.
SELECT account_id, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, count(DISTINCT client_ip) AS clients,
       count(*) AS requests
FROM r WHERE account_id IS NOT NULL GROUP BY ALL
