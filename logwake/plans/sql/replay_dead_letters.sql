WITH invalid AS MATERIALIZED (
    SELECT DISTINCT message_id, value FROM @messages WHERE problem IS NOT NULL
), decoded AS (
    SELECT *, (CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*"') THEN value END) ->> '$' AS content
    FROM invalid
), raw AS (
    SELECT message_id,
           CASE WHEN content IS NULL THEN 'extracted' ELSE 'decoded' END AS repair,
           coalesce(content, regexp_extract(value, '(\{[^{]*\})[^{}]*$', 1)) AS value
    FROM decoded
)
SELECT message_id, repair, user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
FROM @parsed
WHERE problem IS NULL
