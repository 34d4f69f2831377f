SELECT entry_path,
       count(*) AS visits,
       count(*) FILTER (pageviews = 1) AS bounces,
       bounces / count(*) AS bounce_rate,
       avg(pageviews) AS pageviews_per_visit
FROM @visits
WHERE entry_path IS NOT NULL
GROUP BY entry_path
