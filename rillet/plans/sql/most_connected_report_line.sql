-- The most connected vertex as one sentence.
WITH degrees AS (SELECT id, sum(len(neighbors))::BIGINT AS degree FROM adjacency GROUP BY id), names AS (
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
)
SELECT coalesce(n.name, CAST(d.id AS VARCHAR)) || ' is the most popular superhero with '
       || CAST(d.degree AS VARCHAR) || ' co-appearances.' AS line
FROM (SELECT * FROM degrees ORDER BY degree DESC, id DESC LIMIT 1) d LEFT JOIN names n USING (id)
