SELECT user_id,
       total_bytes,
       row_number() OVER heaviest_first AS rank,
       sum(total_bytes) OVER heaviest_first / nullif(sum(total_bytes) OVER (), 0) AS cumulative_share
FROM (SELECT user_id, sum(greatest(num_bytes, 0))::BIGINT AS total_bytes FROM request_logs GROUP BY user_id)
WINDOW heaviest_first AS (ORDER BY total_bytes DESC, user_id)
