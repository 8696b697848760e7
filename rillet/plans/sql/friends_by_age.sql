-- Mean friend count per age.
SELECT age, avg(num_friends) AS mean_friends
FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL
GROUP BY age
ORDER BY age
