-- Distinct accounts and requests per hour and product.
SELECT job_id, product, count(DISTINCT account_id) AS accounts, count(*) AS requests
FROM r GROUP BY job_id, product
