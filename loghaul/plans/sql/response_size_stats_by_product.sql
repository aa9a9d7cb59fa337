-- Response-size statistics per product.
SELECT product, count(*) AS requests, count(response_size) AS sized, min(response_size) AS min_size,
       max(response_size) AS max_size, avg(response_size) AS mean_size, stddev_samp(response_size) AS stddev_size,
       CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM r GROUP BY product
