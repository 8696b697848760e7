-- One row per word occurrence: runs of ASCII letters, digits and underscore, lower-cased.
SELECT line_no, lower(w) AS word
FROM (SELECT line_no, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM book_lines)
