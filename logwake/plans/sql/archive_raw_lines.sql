SELECT value, count(*) AS copies FROM log_lines GROUP BY value
