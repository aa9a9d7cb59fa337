-- Requests, server errors and error rate per web server and hour.
SELECT hostname, job_id, count(*) AS requests, count(*) FILTER (WHERE response_code >= 500) AS errors,
       count(*) FILTER (WHERE response_code >= 500) / count(*) AS error_rate
FROM r WHERE hostname IS NOT NULL GROUP BY hostname, job_id
