SELECT user_id, publish_time AS first_published, message_id, ip
FROM @valid_messages
WHERE user_id NOT IN (SELECT user_id FROM request_logs)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY publish_time, message_id) = 1
