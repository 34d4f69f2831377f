WITH records AS MATERIALIZED @valid_lines
SELECT 'archive' AS output, count(*) AS row_count, coalesce(sum(strlen(value)), 0)::BIGINT AS total FROM log_lines
UNION ALL
SELECT 'filtered', count(*), coalesce(sum(num_bytes), 0)::BIGINT FROM records
WHERE num_bytes > 150 AND num_bytes <= 400 AND event_ts > TIMESTAMP '2025-03-03 22:07:40.214042'
UNION ALL
SELECT 'user_traffic', count(DISTINCT user_id), coalesce(sum(num_bytes), 0)::BIGINT FROM records
UNION ALL
SELECT 'minute_traffic', count(DISTINCT date_trunc('minute', event_ts)), count(event_ts) FROM records
