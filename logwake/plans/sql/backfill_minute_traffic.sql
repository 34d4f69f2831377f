SELECT window_start AS minute, count(*) AS pageviews, 'stream' AS origin
FROM @usable_messages
WHERE publish_time < deadline AND window_start::DATE NOT BETWEEN DATE '2025-03-02' AND DATE '2025-03-05'
GROUP BY window_start
UNION ALL
SELECT minute, pageviews, 'files'
FROM @file_minutes
WHERE minute::DATE BETWEEN DATE '2025-03-02' AND DATE '2025-03-05'
