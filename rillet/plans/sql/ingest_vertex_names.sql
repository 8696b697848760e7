-- The id-to-name table: the first used name line per id wins.
WITH names AS (
    SELECT id, arg_min(name, line_no) AS name
    FROM (
        SELECT line_no,
               TRY_CAST(trim(substr(value, 1, strpos(value, '"') - 1)) AS BIGINT) AS id,
               split_part(substr(value, strpos(value, '"') + 1), '"', 1) AS name
        FROM name_lines
        WHERE strpos(value, '"') > 0 AND regexp_matches(substr(value, strpos(value, '"') + 1), '[^"]')
    )
    WHERE id IS NOT NULL
    GROUP BY id
) SELECT id, name FROM names
