-- Ids with the smallest degree, with names, by id.
WITH degrees AS (SELECT id, sum(len(neighbors))::BIGINT AS degree FROM adjacency GROUP BY id),
names AS (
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
SELECT d.id, n.name, d.degree
FROM degrees d LEFT JOIN names n USING (id)
WHERE d.degree = (SELECT min(degree) FROM degrees)
ORDER BY d.id
