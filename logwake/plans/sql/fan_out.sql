WITH routed AS (
    SELECT problem IS NULL AND message_ts IS NOT NULL AS usable,
           usable AND publish_time < date_trunc('minute', message_ts) + INTERVAL 70 SECOND AS traffic,
           usable AND event_ts IS NOT NULL AS audit,
           NOT usable AS dead_letters
    FROM @messages
)
SELECT output, count(*) AS messages
FROM routed UNPIVOT (reached FOR output IN (traffic, audit, dead_letters))
WHERE reached
GROUP BY output
