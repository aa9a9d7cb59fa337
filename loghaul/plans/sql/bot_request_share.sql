-- Share of each account's requests from self-declared bots, spiders and crawlers.
SELECT account_id, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(lower(user_agent), 'bot|spider|crawl')) AS bot_requests,
       count(*) FILTER (WHERE regexp_matches(lower(user_agent), 'bot|spider|crawl')) / count(*) AS bot_share
FROM r WHERE account_id IS NOT NULL GROUP BY account_id
