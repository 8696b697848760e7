-- The 50 items most like item 11 (score > 0.97, support > 1000), ranked, with titles.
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
r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
anchors AS (SELECT 11::BIGINT AS item_id),
s AS (
    SELECT a.item_id AS anchor_id, b.item_id AS item_id, sum(a.rating * b.rating) AS xy,
           sum(a.rating * a.rating) AS xx, sum(b.rating * b.rating) AS yy, count(*) AS strength
    FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    WHERE a.item_id IN (SELECT item_id FROM anchors)
    GROUP BY 1, 2
),
scored AS (SELECT anchor_id, item_id, round(CASE WHEN sqrt(xx) * sqrt(yy) <> 0 THEN xy / (sqrt(xx) * sqrt(yy)) ELSE 0 END, 12) AS score, strength::BIGINT AS strength FROM s)
SELECT row_number() OVER (ORDER BY score DESC, strength DESC, item_id)::INTEGER AS rank,
       q.item_id, t.title, q.score, q.strength
FROM scored q LEFT JOIN titles t USING (item_id)
WHERE q.score > 0.97 AND q.strength > 1000
ORDER BY rank
LIMIT 50
