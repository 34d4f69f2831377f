WITH shifts AS (
    SELECT publish_time::DATE AS day,
           date_diff('minute', date_trunc('minute', event_ts), window_start) AS shift_minutes,
           count(DISTINCT message_id) AS messages
    FROM @usable_messages
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY day) AS share FROM shifts
