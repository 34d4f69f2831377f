SELECT * EXCLUDE (day, path) FROM @requests
