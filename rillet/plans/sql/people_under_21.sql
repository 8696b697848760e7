-- People strictly younger than 21.
SELECT id, name, age, num_friends FROM people WHERE age < 21
