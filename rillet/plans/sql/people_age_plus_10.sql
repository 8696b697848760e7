-- Every person's name with their age ten years on.
SELECT name, (age + 10)::INTEGER AS age_plus_10 FROM people
