SELECT * FROM request_logs WHERE num_bytes > 150 AND num_bytes <= 400
