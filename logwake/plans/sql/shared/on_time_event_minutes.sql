-- The topic's page views per minute of event time, without the messages published after its deadline.
SELECT count(*) AS pageviews, date_trunc('minute', event_ts) AS minute
FROM @valid_messages
WHERE publish_time < date_trunc('minute', event_ts) + INTERVAL 70 SECOND
GROUP BY ALL
