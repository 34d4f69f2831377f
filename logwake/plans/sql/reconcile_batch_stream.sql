WITH live AS (
    SELECT window_start AS minute,
           count(*) FILTER (publish_time < deadline) AS on_time,
           count(*) FILTER (publish_time >= deadline) AS late
    FROM @usable_messages
    GROUP BY window_start
)
SELECT minute,
       coalesce(pageviews, 0) AS batch_views,
       coalesce(on_time, 0) AS stream_views,
       coalesce(late, 0) AS late_views,
       batch_views - stream_views - late_views AS unexplained
FROM @file_minutes FULL JOIN live USING (minute)
