WITH raw AS (SELECT value, make_timestamp(epoch_us(file_time)) AS file_time FROM log_lines),
objects AS MATERIALIZED @objects
SELECT field,
       kind,
       count(*) AS lines,
       min(file_time) AS first_seen,
       max(file_time) AS last_seen,
       field IN (
           'user_id', 'ip', 'lat', 'lng', 'timestamp', 'http_request', 'user_agent', 'http_response', 'num_bytes'
       ) AS expected
FROM raw JOIN @members USING (value)
GROUP BY field, kind
