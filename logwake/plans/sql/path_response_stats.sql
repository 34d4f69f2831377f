WITH paths AS (
    SELECT path,
           count(*) AS requests,
           count(*) FILTER (http_response BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (http_response BETWEEN 500 AND 599) AS server_errors,
           list(num_bytes ORDER BY num_bytes) FILTER (num_bytes >= 0) AS sizes
    FROM @requests
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT * EXCLUDE (sizes),
       sizes[(len(sizes) + 1) // 2] AS median_bytes,
       sizes[(95 * len(sizes) + 99) // 100] AS p95_bytes
FROM paths
