-- Rating rows per item, least rated first.
SELECT item_id, count(*)::BIGINT AS n
FROM ratings
GROUP BY item_id
ORDER BY n, item_id
