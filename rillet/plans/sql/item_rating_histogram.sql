-- Rows per (item, non-null star value).
SELECT item_id, rating, count(*)::BIGINT AS n
FROM ratings
WHERE rating IS NOT NULL
GROUP BY item_id, rating
