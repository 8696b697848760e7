-- Rows per non-null star value, ordered by value.
SELECT rating, count(*)::BIGINT AS n
FROM ratings
WHERE rating IS NOT NULL
GROUP BY rating
ORDER BY rating
