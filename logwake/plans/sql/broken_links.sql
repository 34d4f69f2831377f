WITH failed AS (
    SELECT user_id, lag(path) OVER visit AS from_path, path AS missing_path
    FROM @timed_requests
    WHERE path IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_ts, path, http_response)
    QUALIFY http_response = 404 AND from_path <> path AND event_ts <= lag(event_ts) OVER visit + INTERVAL 30 MINUTE
)
SELECT from_path, missing_path, count(*) AS failures, count(DISTINCT user_id) AS users FROM failed GROUP BY ALL
