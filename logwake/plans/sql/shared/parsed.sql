-- The rows of the table raw with problem (null if valid), the nine record fields, event_ts and path.
WITH objects AS MATERIALIZED @objects, converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text END AS digits,
           CASE WHEN field IN ('lat', 'lng') THEN try_cast(digits AS DOUBLE) END AS approximate,
           CASE WHEN field IN ('http_response', 'num_bytes') THEN try_cast(digits AS DECIMAL(38, 18)) END AS exact,
           CASE WHEN exact = floor(exact) THEN try_cast(exact AS BIGINT) END AS whole,
           CASE WHEN field IN ('lat', 'lng') THEN coalesce(isfinite(approximate), false)
                WHEN field IN ('http_response', 'num_bytes') THEN whole IS NOT NULL
                ELSE text IS NOT NULL END AS fits
    FROM @members
    WHERE kind <> 'null' AND field IN (
        'user_id', 'ip', 'lat', 'lng', 'timestamp', 'http_request', 'user_agent', 'http_response', 'num_bytes'
    )
), records AS (
    SELECT value,
           count(*) FILTER (field NOT IN ('lat', 'lng')) AS required_fields,
           bool_and(fits) AS fits,
           max(text) FILTER (field = 'user_id') AS user_id,
           max(text) FILTER (field = 'ip') AS ip,
           max(approximate) FILTER (field = 'lat') AS lat,
           max(approximate) FILTER (field = 'lng') AS lng,
           max(text) FILTER (field = 'timestamp') AS timestamp,
           max(text) FILTER (field = 'http_request') AS http_request,
           max(text) FILTER (field = 'user_agent') AS user_agent,
           max(whole) FILTER (field = 'http_response') AS http_response,
           max(whole) FILTER (field = 'num_bytes') AS num_bytes
    FROM converted
    GROUP BY value
)
SELECT raw.*,
       CASE WHEN regexp_full_match(value, '[ \t]*') THEN 'blank'
            WHEN object IS NULL THEN 'bad_syntax'
            WHEN coalesce(required_fields, 0) < 7 THEN 'missing_field'
            WHEN NOT fits THEN 'wrong_type' END AS problem,
       records.* EXCLUDE (value, required_fields, fits),
       timestamp AS time_text,
       @instant AS event_ts,
       @path AS path
FROM raw JOIN objects USING (value) LEFT JOIN records USING (value)
