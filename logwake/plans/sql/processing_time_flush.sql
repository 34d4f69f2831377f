SELECT message_id, publish_time, timestamp_attr, value, coalesce(problem, 'no_message_time') AS problem
FROM @messages
WHERE problem IS NOT NULL OR message_ts IS NULL
