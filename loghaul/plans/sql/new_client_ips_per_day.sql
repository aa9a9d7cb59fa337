-- Distinct and first-seen client addresses per account and day.
WITH pairs AS (
    SELECT DISTINCT account_id, client_ip, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day
    FROM r WHERE account_id IS NOT NULL AND client_ip IS NOT NULL),
firsts AS (SELECT account_id, client_ip, min(day) AS first_day FROM pairs GROUP BY account_id, client_ip)
SELECT p.account_id, p.day, count(*) AS clients, count(*) FILTER (WHERE p.day = f.first_day) AS new_clients
FROM pairs p JOIN firsts f USING (account_id, client_ip) GROUP BY p.account_id, p.day
