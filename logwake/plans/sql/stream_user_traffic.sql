WITH counted AS MATERIALIZED @valid_messages
SELECT *
FROM @user_statistics
JOIN (SELECT user_id, max(publish_time) AS last_published FROM counted GROUP BY user_id) USING (user_id)
