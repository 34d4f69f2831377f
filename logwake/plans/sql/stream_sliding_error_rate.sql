SELECT window_end,
       count(*) AS requests,
       count(*) FILTER (http_response BETWEEN 500 AND 599) AS errors,
       errors / requests AS error_rate
FROM (SELECT window_start + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end, http_response FROM @timely_messages)
GROUP BY window_end
