-- Raw rating lines in either layout with readable user, item and rating.
WITH fields AS (
    SELECT list_transform(string_split(line, CASE WHEN contains(line, '::') THEN '::' ELSE chr(9) END), lambda x: trim(x)) AS f
    FROM (SELECT regexp_replace(value, '\r$', '') AS line FROM rating_lines)
)
SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::DOUBLE AS rating,
       CASE WHEN regexp_full_match(f[4], '[0-9]{1,18}') THEN f[4]::BIGINT END AS epoch_s
FROM fields
WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?')
