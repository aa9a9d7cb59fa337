-- The ten most requested URIs of each account.
SELECT account_id, CAST(rank AS INTEGER) AS rank, uri_request, requests FROM (
    SELECT account_id, uri_request, count(*) AS requests,
           row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, uri_request) AS rank
    FROM r WHERE account_id IS NOT NULL AND uri_request IS NOT NULL GROUP BY account_id, uri_request)
WHERE rank <= 10
