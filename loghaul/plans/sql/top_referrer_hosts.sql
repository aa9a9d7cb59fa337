-- The twenty referring hosts with the most requests.
SELECT CAST(row_number() OVER (ORDER BY requests DESC, referrer_host) AS INTEGER) AS rank, referrer_host, requests
FROM (
    SELECT lower(regexp_extract(substr(referrer, instr(referrer, '://') + 3), '^([^/?#:]*)', 1)) AS referrer_host,
           count(*) AS requests
    FROM r WHERE instr(referrer, '://') > 0 GROUP BY 1)
ORDER BY requests DESC, referrer_host LIMIT 20
