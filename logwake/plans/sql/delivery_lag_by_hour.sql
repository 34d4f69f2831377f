WITH lags AS (
    SELECT DISTINCT message_id,
           date_trunc('hour', publish_time) AS hour,
           epoch_us(publish_time) - epoch_us(event_ts) AS lag
    FROM @valid_messages
    WHERE event_ts IS NOT NULL
)
SELECT hour,
       n AS messages,
       sorted[(50 * n + 99) // 100] AS p50_us,
       sorted[(95 * n + 99) // 100] AS p95_us,
       sorted[(99 * n + 99) // 100] AS p99_us,
       sorted[n] AS max_us
FROM (SELECT hour, count(*) AS n, list(lag ORDER BY lag) AS sorted FROM lags GROUP BY hour)
