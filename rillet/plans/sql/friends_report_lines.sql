-- Mean friends per age as report lines, the mean rounded half up to one decimal.
SELECT row_number() OVER (ORDER BY age)::BIGINT AS pos,
       '(' || CAST(age AS VARCHAR) || ',' || CAST(q // 10 AS VARCHAR) || '.' || CAST(q % 10 AS VARCHAR) || ')' AS line
FROM (
    SELECT age, (20 * sum(num_friends) + count(num_friends)) // (2 * count(num_friends)) AS q
    FROM people WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
)
ORDER BY pos
