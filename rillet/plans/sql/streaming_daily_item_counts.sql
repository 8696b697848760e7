-- Rating rows per UTC day of the rating time and item.
SELECT DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day, item_id, count(*)::BIGINT AS n
FROM ratings
WHERE epoch_s IS NOT NULL
GROUP BY 1, 2
