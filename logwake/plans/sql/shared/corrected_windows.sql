-- The topic's page views per window of message time, with the messages that were less than a day late.
SELECT count(*) AS pageviews, window_end
FROM @usable_messages
WHERE publish_time < deadline + INTERVAL 1 DAY
GROUP BY ALL
