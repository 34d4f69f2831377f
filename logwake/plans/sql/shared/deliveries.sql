-- All messages, unparsed, with message_ts.
SELECT message_id,
       make_timestamp(epoch_us(publish_time)) AS publish_time,
       timestamp_attr,
       value,
       CASE WHEN regexp_full_match(timestamp_attr, '\d{1,13}') THEN epoch_ms(try_cast(timestamp_attr AS BIGINT))
            ELSE @instant END AS message_ts
FROM (SELECT *, timestamp_attr AS time_text FROM log_messages)
