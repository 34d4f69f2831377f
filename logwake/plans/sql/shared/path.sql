-- The path of the column http_request, or null if it has none.
CASE WHEN regexp_full_match(http_request, '[^ ]+ /[^ ]* [^ ]+')
     THEN split_part(split_part(http_request, ' ', 2), '?', 1) END
