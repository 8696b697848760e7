-- The twenty most frequent words, ranked.
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM (
    SELECT lower(w) AS word, count(*)::BIGINT AS n
    FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines)
    GROUP BY 1
)
ORDER BY n DESC, word
LIMIT 20
