-- The column time_text as a UTC timestamp, or null if it is not ISO-8601.
CASE WHEN regexp_full_match(
    time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?'
) THEN make_timestamp(epoch_us(try_cast(
    time_text || CASE WHEN regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ
))) END
