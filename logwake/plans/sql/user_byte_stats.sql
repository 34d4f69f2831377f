WITH counted AS (SELECT * FROM request_logs)
SELECT * FROM @user_statistics
