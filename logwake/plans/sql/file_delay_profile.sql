WITH landed AS (
    SELECT event_ts::DATE AS day, (file_time::DATE - event_ts::DATE)::INTEGER AS days_later, count(*) AS records
    FROM @valid_lines
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(records) OVER (PARTITION BY day ORDER BY days_later) / sum(records) OVER (PARTITION BY day) AS complete
FROM landed
