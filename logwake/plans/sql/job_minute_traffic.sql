SELECT * FROM @file_minutes
