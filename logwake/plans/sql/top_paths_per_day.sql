SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path))::INTEGER AS rank,
       path,
       count(*) AS pageviews,
       count(DISTINCT user_id) AS users
FROM @timed_requests
WHERE path IS NOT NULL
GROUP BY day, path
QUALIFY rank <= 10
