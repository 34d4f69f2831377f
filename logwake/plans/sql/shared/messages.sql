-- All messages, parsed.
WITH raw AS @deliveries
SELECT * FROM @parsed
