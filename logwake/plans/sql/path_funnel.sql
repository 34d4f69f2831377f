WITH views AS MATERIALIZED @timed_requests, browsed AS (
    SELECT user_id, day, min(event_ts) AS reached FROM views WHERE starts_with(path, '/catalog/') GROUP BY ALL
), carted AS (
    SELECT user_id, day, min(event_ts) AS reached FROM views JOIN browsed USING (user_id, day)
    WHERE path = '/cart' AND event_ts > browsed.reached GROUP BY ALL
), checking_out AS (
    SELECT user_id, day, min(event_ts) AS reached FROM views JOIN carted USING (user_id, day)
    WHERE path = '/checkout' AND event_ts > carted.reached GROUP BY ALL
), bought AS (
    SELECT user_id, day, min(event_ts) AS reached FROM views JOIN checking_out USING (user_id, day)
    WHERE path = '/checkout/done' AND event_ts > checking_out.reached GROUP BY ALL
), days AS (
    SELECT day, [count(*), count(carted.reached), count(checking_out.reached), count(bought.reached)] AS users
    FROM browsed
    LEFT JOIN carted USING (user_id, day)
    LEFT JOIN checking_out USING (user_id, day)
    LEFT JOIN bought USING (user_id, day)
    GROUP BY day
)
SELECT day, unnest([1, 2, 3, 4]) AS step, unnest(users) AS users FROM days
