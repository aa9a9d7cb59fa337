-- Requests, bytes and largest response per account and UTC-07:00 day.
SELECT account_id, CAST(event_time - INTERVAL 7 HOUR AS DATE) AS day, count(*) AS requests,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS bytes, max(response_size) AS max_response
FROM r WHERE account_id IS NOT NULL GROUP BY ALL
