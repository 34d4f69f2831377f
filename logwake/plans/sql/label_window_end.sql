SELECT pageviews, minute + INTERVAL 1 MINUTE AS minute FROM @history_minutes
