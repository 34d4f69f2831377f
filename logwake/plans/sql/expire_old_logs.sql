SELECT day, http_response, count(*) AS pageviews, sum(num_bytes)::BIGINT AS total_bytes
FROM @requests
WHERE event_ts < TIMESTAMP '2025-02-15'
GROUP BY ALL
