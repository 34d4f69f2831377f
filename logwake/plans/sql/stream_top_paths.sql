SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY pageviews DESC, path))::INTEGER AS rank, path, pageviews
FROM (
    SELECT date_trunc('hour', message_ts) AS hour, path, count(*) AS pageviews
    FROM @timely_messages
    WHERE path IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 5
