-- Bytes per account and hour with the running total over the account's hours.
SELECT account_id, job_id, bytes,
       CAST(sum(bytes) OVER (PARTITION BY account_id ORDER BY job_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS cumulative_bytes
FROM (SELECT account_id, job_id, CAST(coalesce(sum(response_size), 0) AS BIGINT) AS bytes
      FROM r WHERE account_id IS NOT NULL GROUP BY account_id, job_id)
