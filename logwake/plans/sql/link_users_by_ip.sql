WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT user_id, ip FROM request_logs WHERE user_id NOT IN ('', '-', 'unknown')
), labels(user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION ALL
    SELECT user_id, min(offer)
    FROM (
        SELECT ip, min(group_id) AS offer FROM labels JOIN uses USING (user_id)
        WHERE ip NOT IN ('', '-', 'unknown') GROUP BY ip
    )
    JOIN uses USING (ip)
    JOIN recurring.labels AS known USING (user_id)
    WHERE offer < known.group_id
    GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
