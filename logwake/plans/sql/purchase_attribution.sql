WITH requests AS MATERIALIZED (
    SELECT *, list_filter(
        string_split(substr(split_part(http_request, ' ', 2), length(path) + 2), '&'),
        lambda piece: starts_with(piece, 'ref=')
    )[1][5:] AS source
    FROM @timed_requests
    WHERE path IS NOT NULL AND user_id NOT IN ('', '-', 'unknown')
), purchases AS (
    SELECT DISTINCT user_id, event_ts AS bought_at
    FROM requests
    WHERE path = '/checkout/done' AND http_response BETWEEN 200 AND 299
), touches AS (
    SELECT DISTINCT user_id, event_ts, source FROM requests WHERE source <> ''
), pairs AS (
    SELECT coalesce(source, '') AS source,
           row_number() OVER (PARTITION BY purchases.user_id, bought_at ORDER BY event_ts, source) AS place,
           count(*) OVER (PARTITION BY purchases.user_id, bought_at) AS places
    FROM purchases
    LEFT JOIN touches
      ON touches.user_id = purchases.user_id AND event_ts BETWEEN bought_at - INTERVAL 168 HOUR AND bought_at
)
SELECT source,
       count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = places) AS last_touch,
       sum(1 / places) AS shared_credit
FROM pairs
GROUP BY source
