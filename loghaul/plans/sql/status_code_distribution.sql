-- Requests per hour, product and response code with the code's share of the hour and product.
SELECT job_id, product, response_code, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY job_id, product) AS share
FROM r GROUP BY job_id, product, response_code
