SELECT coalesce(day::VARCHAR, 'unknown') AS day,
       sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after,
       sum(num_bytes)::BIGINT AS total_bytes
FROM (SELECT *, count(*) AS copies FROM @requests GROUP BY ALL)
GROUP BY ALL
