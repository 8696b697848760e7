-- People rows with both numbers present.
SELECT id, name, age, num_friends FROM people WHERE age IS NOT NULL AND num_friends IS NOT NULL
