SELECT ip, lat, lng, timestamp, num_bytes FROM request_logs
