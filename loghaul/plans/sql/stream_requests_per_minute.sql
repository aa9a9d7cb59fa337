-- Requests and bytes per one-minute window and product.
SELECT date_trunc('minute', event_time) AS window_start, product, count(*) AS requests,
       CAST(sum(response_size) AS BIGINT) AS bytes
FROM r GROUP BY ALL
