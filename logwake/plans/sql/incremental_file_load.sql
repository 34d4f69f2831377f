SELECT source_file, event_ts::DATE AS event_day, count(*) AS records, sum(num_bytes)::BIGINT AS total_bytes
FROM @valid_lines
WHERE event_ts IS NOT NULL
GROUP BY ALL
