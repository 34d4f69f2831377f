SELECT time_bucket(INTERVAL 10 MINUTE, publish_time) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages,
       count(*) FILTER (problem IS NOT NULL OR message_ts IS NULL) AS rejected,
       rejected / count(*) AS rejected_share
FROM @messages
GROUP BY window_end
