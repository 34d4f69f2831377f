SELECT grain,
       date_trunc(grain, event_ts) AS period_start,
       count(*) AS pageviews,
       sum(num_bytes)::BIGINT AS total_bytes,
       count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM @timed_requests)
GROUP BY ALL
