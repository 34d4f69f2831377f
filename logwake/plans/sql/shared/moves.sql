-- One row for each two neighbouring page requests of a user that are at most 30 minutes apart.
SELECT lag(path) OVER visit AS from_path, path AS to_path
FROM @timed_requests
WHERE path IS NOT NULL
WINDOW visit AS (PARTITION BY user_id ORDER BY event_ts, path)
QUALIFY event_ts <= lag(event_ts) OVER visit + INTERVAL 30 MINUTE
