WITH counted AS @valid_lines
SELECT * FROM @user_statistics
