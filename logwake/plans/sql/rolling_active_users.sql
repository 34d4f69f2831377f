WITH active AS MATERIALIZED (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen FROM @timed_requests
)
SELECT day,
       count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
