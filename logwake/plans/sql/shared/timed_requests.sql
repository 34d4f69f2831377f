SELECT * FROM @requests WHERE event_ts IS NOT NULL
