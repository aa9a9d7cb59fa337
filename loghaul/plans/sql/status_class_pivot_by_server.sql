-- Requests per web server split by response class.
SELECT hostname,
       count(*) FILTER (WHERE response_code BETWEEN 200 AND 299) AS s2xx,
       count(*) FILTER (WHERE response_code BETWEEN 300 AND 399) AS s3xx,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499) AS s4xx,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS s5xx,
       count(*) FILTER (WHERE response_code IS NULL OR response_code < 200 OR response_code > 599) AS other,
       count(*) AS total
FROM r WHERE hostname IS NOT NULL GROUP BY hostname
