-- All log lines, parsed.
WITH raw AS (SELECT * REPLACE (make_timestamp(epoch_us(file_time)) AS file_time) FROM log_lines)
SELECT * FROM @parsed
