SELECT * FROM @lines WHERE problem IS NULL
