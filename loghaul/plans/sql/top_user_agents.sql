-- The twenty most frequent user agents and their share of requests with an agent.
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_agent) AS INTEGER) AS rank, user_agent, requests,
       requests / (SELECT count(*) FROM r WHERE user_agent IS NOT NULL) AS share
FROM (SELECT user_agent, count(*) AS requests FROM r WHERE user_agent IS NOT NULL GROUP BY user_agent)
ORDER BY requests DESC, user_agent LIMIT 20
