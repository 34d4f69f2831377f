SELECT * FROM @history_minutes
