SELECT pageviews FROM @on_time_event_minutes
