-- The top-level members of the table objects, of a repeated name the last, with kind and scalar text.
SELECT objects.value,
       member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN json_exists(member.value, '$."#number"') THEN 'number'
            ELSE lower(member.type) END AS kind,
       CASE WHEN kind = 'number' THEN member.value ->> '$."#number"'
            WHEN kind IN ('string', 'boolean') THEN member.value ->> '$' END AS text
FROM objects, json_each(objects.object) AS member
QUALIFY row_number() OVER (PARTITION BY objects.value, member.key ORDER BY member.id DESC) = 1
