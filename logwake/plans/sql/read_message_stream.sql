SELECT message_id, publish_time, message_ts, value FROM @deliveries
