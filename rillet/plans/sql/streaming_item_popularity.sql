-- Final running rows per item of the rating stream.
SELECT item_id, count(*)::BIGINT AS n
FROM ratings
GROUP BY item_id
