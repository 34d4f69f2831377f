SELECT * FROM @corrected_windows
