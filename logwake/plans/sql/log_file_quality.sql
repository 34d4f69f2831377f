SELECT source_file,
       count(*) AS lines,
       count(*) FILTER (problem = 'blank') AS blank,
       count(*) FILTER (problem = 'bad_syntax') AS bad_syntax,
       count(*) FILTER (problem = 'missing_field') AS missing_field,
       count(*) FILTER (problem = 'wrong_type') AS wrong_type,
       count(*) FILTER (problem IS NULL AND event_ts IS NULL) AS bad_time,
       count(*) FILTER (problem IS NULL AND event_ts IS NOT NULL) AS usable
FROM @lines
GROUP BY source_file
