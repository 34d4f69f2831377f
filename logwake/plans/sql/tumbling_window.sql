SELECT user_id,
       event_ts,
       date_trunc('minute', event_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end
FROM @timed_requests
