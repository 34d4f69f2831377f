-- The usable messages whose message time is within a day of their publish time.
SELECT * FROM @usable_messages
WHERE message_ts BETWEEN publish_time - INTERVAL 24 HOUR AND publish_time + INTERVAL 24 HOUR
