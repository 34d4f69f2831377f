SELECT from_path, to_path, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM @moves
GROUP BY from_path, to_path
