-- The history's page views per minute of event time.
SELECT count(*) AS pageviews, date_trunc('minute', event_ts) AS minute FROM @timed_requests GROUP BY ALL
