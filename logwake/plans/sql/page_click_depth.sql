WITH RECURSIVE paths AS MATERIALIZED (
    SELECT DISTINCT path FROM @timed_requests WHERE path IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT * FROM @moves
), reached(path, depth) USING KEY (path) AS (
    SELECT path, 0 FROM paths WHERE path = '/'
    UNION ALL
    SELECT DISTINCT to_path, depth + 1
    FROM reached JOIN links ON path = from_path
    WHERE to_path NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, depth FROM paths LEFT JOIN reached USING (path)
