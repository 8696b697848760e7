-- People per age as report lines, the null age first.
SELECT row_number() OVER (ORDER BY age NULLS FIRST)::BIGINT AS pos,
       coalesce(CAST(age AS VARCHAR), 'null') || ' ' || CAST(n AS VARCHAR) AS line
FROM (SELECT age, count(*) AS n FROM people GROUP BY age)
ORDER BY pos
