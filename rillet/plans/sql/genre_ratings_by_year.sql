-- Ratings and their mean for each genre and UTC year.
WITH catalogue AS (
    SELECT item_id, arg_max(genres, line_no) AS genres
    FROM (
        SELECT line_no, TRY_CAST(parts[1] AS BIGINT) AS item_id, coalesce(parts[3], '') AS genres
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
item_genres AS (SELECT item_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM catalogue)
SELECT genre, year(make_timestamp(epoch_s * 1000000))::INTEGER AS year, count(*) AS n, avg(rating) AS mean_rating
FROM ratings JOIN item_genres USING (item_id)
WHERE rating IS NOT NULL AND epoch_s IS NOT NULL AND genre <> ''
GROUP BY 1, 2
