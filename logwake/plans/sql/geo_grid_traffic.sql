SELECT floor(lat)::INTEGER AS lat_cell,
       floor(lng)::INTEGER AS lng_cell,
       count(*) AS pageviews,
       count(DISTINCT user_id) AS users,
       sum(num_bytes)::BIGINT AS total_bytes
FROM request_logs
WHERE @located
GROUP BY ALL
