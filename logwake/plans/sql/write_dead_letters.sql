SELECT value FROM @messages WHERE problem IS NOT NULL OR message_ts IS NULL
