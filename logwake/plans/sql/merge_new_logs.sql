SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes FROM @valid_lines
EXCEPT
SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes FROM request_logs
