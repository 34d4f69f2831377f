SELECT window_end, pageviews FROM @corrected_windows
