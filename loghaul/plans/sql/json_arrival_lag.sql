-- Records per JSON feed by days from their event date to their folder date (site folders moved a day on).
SELECT feed, CAST(date_diff('day', CAST(event_time - INTERVAL 7 HOUR AS DATE), folder) AS INTEGER) AS lag_days,
       count(*) AS records
FROM (SELECT feed, event_time, make_date(year, month, day) AS folder FROM fr WHERE feed IN ('access_json', 'cache_json')
      UNION ALL
      SELECT 'wordpress', event_time, make_date(year, month, day) + INTERVAL 1 DAY FROM snaps WHERE event_time IS NOT NULL)
GROUP BY ALL
