-- The ten accounts with the most requests, their share of all requests and their bytes.
SELECT CAST(row_number() OVER (ORDER BY requests DESC, account_id) AS INTEGER) AS rank, account_id, requests,
       requests / (SELECT count(*) FROM r) AS share, bytes
FROM (SELECT account_id, count(*) AS requests, CAST(sum(response_size) AS BIGINT) AS bytes
      FROM r WHERE account_id IS NOT NULL GROUP BY account_id)
ORDER BY requests DESC, account_id LIMIT 10
