WITH pairs AS (
    SELECT user_id,
           lag(event_ts) OVER route AS from_time,
           event_ts AS to_time,
           lag(lat) OVER route AS from_lat,
           lag(lng) OVER route AS from_lng,
           lat AS to_lat,
           lng AS to_lng
    FROM @timed_requests
    WHERE @located AND user_id NOT IN ('', '-', 'unknown')
    WINDOW route AS (PARTITION BY user_id ORDER BY event_ts, lat, lng)
)
SELECT user_id, from_time, to_time, to_lat, to_lng,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(to_lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - from_lng) / 2), 2)
       ))) AS km
FROM pairs
WHERE km > 500 AND km > 1000 * (epoch_us(to_time) - epoch_us(from_time)) / 3600e6
