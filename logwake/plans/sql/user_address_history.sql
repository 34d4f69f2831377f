WITH instants AS (
    SELECT user_id, event_ts, min(ip) AS ip
    FROM (SELECT user_id, ip, event_ts FROM @requests UNION ALL SELECT user_id, ip, event_ts FROM @valid_lines)
    WHERE event_ts IS NOT NULL AND user_id NOT IN ('', '-', 'unknown') AND ip NOT IN ('', '-', 'unknown')
    GROUP BY user_id, event_ts
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts)
            - row_number() OVER (PARTITION BY user_id, ip ORDER BY event_ts) AS stay
    FROM instants
), stays AS (
    SELECT user_id, ip, min(event_ts) AS valid_from, max(event_ts) AS last_seen FROM numbered GROUP BY user_id, ip, stay
)
SELECT user_id, ip, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, last_seen
FROM stays
