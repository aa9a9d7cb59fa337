-- Busiest event hour per account and day (ties: earliest hour).
SELECT account_id, day, job_id, requests, day_requests FROM (
    SELECT account_id, day, job_id, requests, sum(requests) OVER (PARTITION BY account_id, day) AS day_requests,
           row_number() OVER (PARTITION BY account_id, day ORDER BY requests DESC, job_id) AS k
    FROM (SELECT account_id, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, job_id, count(*) AS requests
          FROM r WHERE account_id IS NOT NULL GROUP BY ALL))
WHERE k = 1
