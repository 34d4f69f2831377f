WITH names AS (
    SELECT day, translate(
        trim(split_part(user_agent, '/', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS name
    FROM @timed_requests
), families AS (
    SELECT day, CASE WHEN name IN ('', '-') THEN 'unknown' ELSE name END AS family, count(*) AS pageviews
    FROM names
    GROUP BY ALL
)
SELECT *, pageviews / sum(pageviews) OVER (PARTITION BY day) AS share FROM families
