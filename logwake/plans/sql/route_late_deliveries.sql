WITH raw AS (
    SELECT delivery_id,
           message_id,
           value,
           row_number() OVER arrivals AS arrival,
           make_timestamp(epoch_us(publish_time)) AS published,
           make_timestamp(epoch_us(max(publish_time) OVER arrivals)) AS clock,
           CASE WHEN regexp_full_match(timestamp_attr, '\d{1,13}') THEN epoch_ms(try_cast(timestamp_attr AS BIGINT))
                ELSE @instant END AS message_ts
    FROM (SELECT *, timestamp_attr AS time_text FROM message_deliveries)
    WINDOW arrivals AS (ORDER BY received_at, delivery_id)
), windowed AS (
    SELECT *,
           date_trunc('minute', message_ts) + INTERVAL 60 SECOND AS window_end,
           window_end + INTERVAL 10 SECOND AS deadline,
           clock < deadline + INTERVAL 1 DAY AS counts
    FROM @parsed
    WHERE problem IS NULL AND message_ts IS NOT NULL
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY arrival) AS so_far FROM windowed
)
SELECT delivery_id,
       message_id,
       window_end,
       CASE WHEN counts THEN 'corrected' ELSE 'expired' END AS outcome,
       CASE WHEN counts THEN so_far END AS pageviews,
       published < deadline AS overtaken
FROM counted
WHERE clock >= deadline
