WITH everything AS (
    SELECT user_id, http_request, path, http_response, true AS in_table FROM @requests
    UNION ALL
    SELECT user_id, http_request, path, http_response, false FROM @valid_lines
)
SELECT user_id, count(*) FILTER (in_table) AS records_removed, count(*) FILTER (NOT in_table) AS lines_removed
FROM everything
WHERE user_id NOT IN ('', '-', 'unknown')
GROUP BY user_id
HAVING bool_or(
    split_part(http_request, ' ', 1) = 'DELETE' AND path = '/account' AND http_response BETWEEN 200 AND 299
)
