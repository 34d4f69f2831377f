WITH windowed AS MATERIALIZED (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS start, user_id, http_response BETWEEN 500 AND 599 AS failed
    FROM @timed_requests
), bad AS (
    SELECT start, start - to_minutes(5 * row_number() OVER (ORDER BY start)) AS run
    FROM windowed
    GROUP BY start
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT min(start) AS started,
       max(start) + INTERVAL 5 MINUTE AS ended,
       count(*) AS requests,
       count(*) FILTER (failed) AS errors,
       count(DISTINCT user_id) FILTER (failed) AS users_hit
FROM windowed JOIN bad USING (start)
GROUP BY run
