SELECT window_end, count(*) AS pageviews FROM @usable_messages WHERE publish_time < deadline GROUP BY ALL
