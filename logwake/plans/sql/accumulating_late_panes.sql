WITH windows AS (
    SELECT window_end, count(*) FILTER (publish_time < deadline) AS on_time, count(*) AS total
    FROM @usable_messages
    WHERE publish_time < deadline + INTERVAL 1 DAY
    GROUP BY window_end
)
SELECT pageviews, window_end, CASE WHEN pageviews = on_time THEN 'on_time' ELSE 'late' END AS timing
FROM (SELECT *, unnest(generate_series(greatest(on_time, 1), total)) AS pageviews FROM windows)
