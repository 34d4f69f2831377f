-- The history's visits: a user's requests with no gap longer than 30 minutes.
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS gap
    FROM @timed_requests
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked
)
SELECT user_id,
       min(event_ts) AS session_start,
       max(event_ts) AS session_end,
       count(*) AS pageviews,
       sum(num_bytes)::BIGINT AS total_bytes,
       first(path ORDER BY event_ts, http_request) AS entry_path,
       last(path ORDER BY event_ts, http_request) AS exit_path
FROM numbered
GROUP BY user_id, visit
