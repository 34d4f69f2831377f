WITH windows AS (
    SELECT grace_seconds,
           count(*) FILTER (publish_time < window_end + to_seconds(grace_seconds)) AS counted,
           count(*) - counted AS missed
    FROM (SELECT *, unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS grace_seconds FROM @usable_messages)
    GROUP BY grace_seconds, window_end
)
SELECT grace_seconds,
       sum(counted)::BIGINT AS on_time,
       sum(missed)::BIGINT AS late,
       count(*) FILTER (missed = 0) AS complete_windows,
       count(*) FILTER (missed > 0) AS short_windows
FROM windows
GROUP BY grace_seconds
