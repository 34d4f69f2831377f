SELECT source_file, value FROM log_lines
