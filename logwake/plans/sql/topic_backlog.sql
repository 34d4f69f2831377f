WITH messages AS MATERIALIZED (
    SELECT epoch_us(min(publish_time)) // 1000 AS published_ms,
           greatest(epoch_us(min(received_at)) // 1000, published_ms) AS received_ms
    FROM message_deliveries
    GROUP BY message_id
), minutes AS (
    SELECT unnest(range(day * 1440, (day + 1) * 1440)) AS minute
    FROM (SELECT DISTINCT unnest([published_ms, received_ms]) // 86400000 AS day FROM messages)
), spans AS (
    SELECT *, unnest(generate_series(published_ms // 60000, received_ms // 60000)) AS minute FROM messages
)
SELECT make_timestamp((minute + 1) * 60000000) AS window_end,
       count(*) FILTER (published_ms // 60000 = minute) AS published,
       count(*) FILTER (received_ms // 60000 = minute) AS received,
       count(*) FILTER (received_ms // 60000 > minute) AS waiting,
       (minute + 1) * 60000 - min(published_ms) FILTER (received_ms // 60000 > minute) AS oldest_wait_ms
FROM minutes LEFT JOIN spans USING (minute)
GROUP BY minute
