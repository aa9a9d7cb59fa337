-- Requests per product and method with the method's share of the product.
SELECT product, method, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM r GROUP BY product, method
