SELECT user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes,
       min(side) AS only_in,
       count(*) AS copies
FROM (SELECT *, 'files' AS side FROM @valid_lines UNION ALL BY NAME SELECT *, 'topic' AS side FROM @valid_messages)
GROUP BY ALL
HAVING min(side) = max(side)
