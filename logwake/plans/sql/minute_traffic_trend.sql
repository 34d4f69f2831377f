WITH counts AS MATERIALIZED @history_minutes, calendar AS (
    SELECT day, day + to_minutes(unnest(range(-60, 1440))) AS minute
    FROM (SELECT DISTINCT minute::DATE::TIMESTAMP AS day FROM counts)
), series AS (
    SELECT day, minute, coalesce(pageviews, 0) AS pageviews FROM calendar LEFT JOIN counts USING (minute)
), summed AS (
    SELECT *, sum(pageviews) OVER (PARTITION BY day ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS recent
    FROM series
)
SELECT minute,
       pageviews,
       recent / 60 AS baseline,
       CASE WHEN pageviews >= 10 AND 20 * pageviews > recent THEN 'spike'
            WHEN pageviews = 0 AND recent >= 300 THEN 'silent'
            ELSE 'normal' END AS state
FROM summed
WHERE minute >= day
