-- The valid messages with a message time, with their one-minute window and its deadline.
SELECT *,
       date_trunc('minute', message_ts) AS window_start,
       window_start + INTERVAL 60 SECOND AS window_end,
       window_end + INTERVAL 10 SECOND AS deadline
FROM @valid_messages
WHERE message_ts IS NOT NULL
