-- Final running word frequencies of the text stream.
SELECT lower(w) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines)
GROUP BY 1
