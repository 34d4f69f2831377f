WITH loads AS (
    SELECT ip, event_ts, count(*) OVER (
        PARTITION BY ip ORDER BY epoch_us(event_ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM @timed_requests
)
SELECT ip,
       count(*) AS requests,
       max(recent) AS peak_requests,
       first(event_ts ORDER BY recent DESC, event_ts) AS peak_time
FROM loads
GROUP BY ip
