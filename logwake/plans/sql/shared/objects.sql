-- Each distinct value of the table raw that is one JSON object, rewritten as strict JSON.
-- Number members are wrapped as {"#number": "<text>"} to keep them as written.
WITH tokenised AS (
    SELECT value,
           regexp_extract_all(value, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[\w$.+-]+|[^ \t\r\n]') AS tokens
    FROM (SELECT DISTINCT value FROM raw)
), rewritten AS (
    SELECT value, array_to_string(list_transform(
        list_zip(tokens, list_prepend('', tokens), list_append(tokens[2:], ''), true),
        lambda t: CASE
            WHEN t[1] LIKE '"%"' THEN t[1]
            WHEN t[1] LIKE '''%''' THEN '"' || array_to_string(list_transform(
                list_prepend('', regexp_extract_all(t[1][2:-2], '(?s)\\.|.')),
                lambda c: CASE c WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE c END
            ), '') || '"'
            WHEN t[3] = ':' AND regexp_full_match(t[1], '[\w$]+') THEN '"' || t[1] || '"'
            WHEN regexp_full_match(t[1], '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN CASE WHEN t[2] = ':' THEN '{"#number":"' || t[1] || '"}' ELSE t[1] END
            WHEN t[1] = ',' AND t[3] IN ('}', ']') THEN '!'
            WHEN t[1] IN ('{', '}', '[', ']', ',', ':', 'true', 'false', 'null') THEN t[1]
            ELSE '!'
        END
    ), ' ') AS object
    FROM tokenised
)
SELECT value, CASE WHEN object LIKE '{%' AND json_valid(object) THEN object END AS object FROM rewritten
