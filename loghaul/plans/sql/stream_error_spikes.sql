-- Five-minute windows of a web server with at least 10 server errors making up at least 20% of requests.
SELECT hostname, window_start, requests, errors, errors / requests AS error_rate
FROM (SELECT hostname, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS requests,
             count(*) FILTER (WHERE response_code >= 500) AS errors
      FROM r WHERE hostname IS NOT NULL GROUP BY ALL)
WHERE errors >= 10 AND errors / requests >= 0.2
