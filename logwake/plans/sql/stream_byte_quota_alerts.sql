WITH taken AS (
    SELECT DISTINCT message_id, user_id, message_ts, message_ts::DATE AS day, greatest(num_bytes, 0) AS bytes
    FROM @timely_messages
), running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY user_id, day ORDER BY message_ts) AS so_far FROM taken
)
SELECT user_id, day, min(message_ts) AS crossed_at, max(so_far)::BIGINT AS day_bytes
FROM running
WHERE so_far > 10000000
GROUP BY user_id, day
