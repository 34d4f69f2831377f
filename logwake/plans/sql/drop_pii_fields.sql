SELECT * EXCLUDE (user_agent) FROM request_logs
