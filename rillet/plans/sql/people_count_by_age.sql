-- People rows per age, the null age first.
SELECT age, count(*)::BIGINT AS n FROM people GROUP BY age ORDER BY age NULLS FIRST
