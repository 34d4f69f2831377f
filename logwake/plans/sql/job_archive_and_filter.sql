SELECT ip, lat, lng, timestamp, num_bytes
FROM @valid_lines
WHERE num_bytes > 150 AND num_bytes <= 400 AND event_ts > TIMESTAMP '2025-03-03 22:07:40.214042'
