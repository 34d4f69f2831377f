WITH counted AS MATERIALIZED (
    SELECT user_id, num_bytes, true AS is_history FROM request_logs
    UNION ALL
    SELECT user_id, num_bytes, false FROM @valid_lines
), outcomes AS (
    SELECT user_id,
           CASE WHEN bool_and(is_history) THEN 'unchanged'
                WHEN bool_or(is_history) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM counted
    GROUP BY user_id
)
SELECT * FROM @user_statistics JOIN outcomes USING (user_id)
