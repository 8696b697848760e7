-- Final running star-value histogram of the rating stream (the batch histogram).
SELECT rating, count(*)::BIGINT AS n
FROM ratings
WHERE rating IS NOT NULL
GROUP BY rating
