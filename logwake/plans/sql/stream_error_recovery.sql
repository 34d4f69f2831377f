WITH taken AS MATERIALIZED (
    SELECT DISTINCT message_id, user_id, path, message_ts, http_response FROM @timely_messages WHERE path IS NOT NULL
)
SELECT failure.message_id,
       failure.user_id,
       failure.path,
       failure.message_ts AS failed_at,
       min(success.message_ts) AS recovered_at
FROM taken AS failure
LEFT JOIN (SELECT * FROM taken WHERE http_response BETWEEN 200 AND 399) AS success
    ON success.user_id = failure.user_id
    AND success.path = failure.path
    AND success.message_ts > failure.message_ts
    AND success.message_ts <= failure.message_ts + INTERVAL 5 MINUTE
WHERE failure.http_response BETWEEN 500 AND 599
GROUP BY ALL
