SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
FROM @valid_lines
WHERE event_ts > TIMESTAMP '2025-03-03 22:07:40.214042'
