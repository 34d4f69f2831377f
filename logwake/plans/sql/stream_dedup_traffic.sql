SELECT date_trunc('minute', event_ts) AS minute, count(*) AS pageviews
FROM (
    SELECT DISTINCT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes, event_ts
    FROM @valid_messages
    WHERE event_ts BETWEEN publish_time - INTERVAL 24 HOUR AND publish_time + INTERVAL 24 HOUR
)
GROUP BY ALL
