WITH judged AS (
    SELECT *, publish_time < deadline + to_days(lateness_days) AS is_kept
    FROM range(8) AS choices(lateness_days) LEFT JOIN @usable_messages ON true
)
SELECT lateness_days::INTEGER AS lateness_days,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (NOT is_kept) AS dropped,
       count(DISTINCT window_end) FILTER (is_kept AND publish_time >= deadline) AS corrected_windows,
       count(DISTINCT window_end) FILTER (NOT is_kept) AS short_windows
FROM judged
GROUP BY ALL
