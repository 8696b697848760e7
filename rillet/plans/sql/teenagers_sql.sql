-- People aged 13 to 19 inclusive.
SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19
