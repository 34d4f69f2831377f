SELECT * FROM @messages WHERE problem IS NULL
