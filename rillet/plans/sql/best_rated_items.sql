-- The ten best-rated items among those with at least 100 ratings, ranked, with titles.
WITH titles AS (
    SELECT item_id, arg_max(title, line_no) AS title
    FROM (
        SELECT line_no, TRY_CAST(parts[1] AS BIGINT) AS item_id, parts[2] AS title
        FROM (
            SELECT line_no, string_split(regexp_replace(decode(unhex(regexp_replace(regexp_replace(
                regexp_replace(hex(raw),
                    '([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|[0-9A-F]{2})',
                    '\1-\2;', 'g'),
                '-[0-9A-F]+;', 'EFBFBD', 'g'), '-;', '', 'g'))), '\r$', ''), '::') AS parts
            FROM catalog_lines
        )
        WHERE len(list_filter(parts[2:], lambda x: x <> '')) > 0
    )
    WHERE item_id IS NOT NULL
    GROUP BY item_id
),
per_item AS (
    SELECT item_id, count(*)::BIGINT AS n, avg(rating) AS mean_rating
    FROM ratings WHERE rating IS NOT NULL GROUP BY item_id HAVING count(*) >= 100
),
best AS (
    SELECT row_number() OVER (ORDER BY mean_rating DESC, n DESC, item_id)::INTEGER AS rank, item_id, n, mean_rating
    FROM per_item ORDER BY mean_rating DESC, n DESC, item_id LIMIT 10
)
SELECT b.rank, b.item_id, t.title, b.n, b.mean_rating
FROM best b LEFT JOIN titles t USING (item_id)
ORDER BY b.rank
