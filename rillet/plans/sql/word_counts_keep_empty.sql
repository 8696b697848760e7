-- Token frequencies including the empty token of blank and punctuation-led lines.
WITH lines AS (
    SELECT value, regexp_replace(value, '[^A-Za-z0-9_]+$', '') AS stripped FROM book_lines
),
toks AS (
    SELECT unnest(CASE
        WHEN value = '' THEN ['']
        WHEN stripped = '' THEN []::VARCHAR[]
        ELSE regexp_split_to_array(stripped, '[^A-Za-z0-9_]+')
    END) AS t
    FROM lines
)
SELECT lower(t) AS word, count(*)::BIGINT AS n FROM toks GROUP BY 1 ORDER BY n, word
