-- Word frequencies as report lines, rarest first.
SELECT row_number() OVER (ORDER BY n, word)::BIGINT AS pos, word || ': ' || CAST(n AS VARCHAR) AS line
FROM (
    SELECT lower(w) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines)
    GROUP BY 1
)
ORDER BY pos
