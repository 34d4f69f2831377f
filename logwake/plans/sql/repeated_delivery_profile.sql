WITH sent AS (
    SELECT min(publish_time)::DATE AS day, count(*) AS deliveries, count(DISTINCT message_id) AS ids
    FROM @valid_messages
    GROUP BY user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
)
SELECT day,
       count(*) AS requests,
       sum(ids - 1)::BIGINT AS retries,
       sum(deliveries - ids)::BIGINT AS redeliveries,
       (retries + redeliveries) / requests AS overcount
FROM sent
GROUP BY day
