WITH marked AS (
    SELECT *, message_ts > lag(message_ts) OVER (PARTITION BY user_id ORDER BY message_ts) + INTERVAL 30 MINUTE AS gap
    FROM @timely_messages
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY message_ts) AS visit FROM marked
)
SELECT user_id,
       min(message_ts) AS session_start,
       max(message_ts) AS session_end,
       count(*) AS pageviews,
       sum(num_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY user_id, visit
