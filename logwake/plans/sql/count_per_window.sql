SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, pageviews FROM @history_minutes
