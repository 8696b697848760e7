-- Points with their reproducible key-hash split.
WITH split AS (
    SELECT line_no, label, x,
           (('0x' || substr(md5('42:' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_train
    FROM points
)
SELECT line_no, label, x, is_train FROM split
