-- The log files' page views per minute of event time.
SELECT count(*) AS pageviews, date_trunc('minute', event_ts) AS minute
FROM @valid_lines
WHERE event_ts IS NOT NULL
GROUP BY ALL
