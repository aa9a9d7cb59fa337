-- The ten busiest client addresses of each hour, with their distinct accounts.
SELECT job_id, CAST(rank AS INTEGER) AS rank, client_ip, requests, accounts FROM (
    SELECT job_id, client_ip, count(*) AS requests, count(DISTINCT account_id) AS accounts,
           row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, client_ip) AS rank
    FROM r WHERE client_ip IS NOT NULL GROUP BY job_id, client_ip)
WHERE rank <= 10
