-- Requests, bytes, client and server errors and distinct clients per hour, product and account.
SELECT job_id, product, account_id, count(*) AS requests,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE response_code >= 500) AS server_errors,
       count(DISTINCT client_ip) AS distinct_clients
FROM r GROUP BY job_id, product, account_id
