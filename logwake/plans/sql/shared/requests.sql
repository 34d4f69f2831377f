-- The history with event_ts, day and path.
SELECT * EXCLUDE (time_text), @instant AS event_ts, event_ts::DATE AS day, @path AS path
FROM (SELECT *, timestamp AS time_text FROM request_logs)
