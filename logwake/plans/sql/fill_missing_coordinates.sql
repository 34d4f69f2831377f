WITH records AS MATERIALIZED @requests, donors AS (
    SELECT ip, event_ts, lat, lng
    FROM records
    WHERE @located AND event_ts IS NOT NULL AND ip NOT IN ('', '-', 'unknown')
    QUALIFY row_number() OVER (PARTITION BY ip, event_ts ORDER BY lat, lng) = 1
), unlocated AS (
    SELECT user_id, ip, timestamp, event_ts FROM records WHERE NOT @located
)
SELECT user_id, unlocated.ip, timestamp, lat, lng
FROM unlocated ASOF LEFT JOIN donors ON unlocated.ip = donors.ip AND unlocated.event_ts >= donors.event_ts
