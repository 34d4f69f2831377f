-- Byte statistics per user over the table counted.
SELECT user_id,
       count(*) AS "TotalNumOfBytes",
       sum(num_bytes)::BIGINT AS "TotalSumOfBytes",
       max(num_bytes) AS "MaxValueOfBytes",
       min(num_bytes) AS "MinValueOfBytes"
FROM counted
GROUP BY user_id
