SELECT count(*) AS pageviews, window_end AS minute FROM @usable_messages WHERE publish_time < deadline GROUP BY ALL
