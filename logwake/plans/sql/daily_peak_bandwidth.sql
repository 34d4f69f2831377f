WITH volumes AS MATERIALIZED (
    SELECT day, time_bucket(INTERVAL 5 MINUTE, event_ts) AS start, sum(greatest(num_bytes, 0))::BIGINT AS volume
    FROM @timed_requests
    GROUP BY ALL
), calendar AS (
    SELECT day, day + to_minutes(5 * unnest(range(288))) AS start FROM (SELECT DISTINCT day FROM volumes)
)
SELECT day,
       sum(volume)::BIGINT AS total_bytes,
       max(volume) AS peak_bytes,
       first(start ORDER BY volume DESC, start) AS peak_start,
       list(volume ORDER BY volume)[274] AS p95_bytes
FROM (SELECT day, start, coalesce(volume, 0) AS volume FROM calendar LEFT JOIN volumes USING (day, start))
GROUP BY day
