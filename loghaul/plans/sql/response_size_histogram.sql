-- Responses and bytes per product and power-of-two size bucket.
SELECT product, CAST(CASE WHEN response_size <= 0 THEN -1 ELSE floor(log2(response_size)) END AS INTEGER) AS bucket,
       count(*) AS responses, CAST(sum(response_size) AS BIGINT) AS bytes
FROM r WHERE response_size IS NOT NULL GROUP BY ALL
