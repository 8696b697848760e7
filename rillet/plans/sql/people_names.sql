-- The name of every people row.
SELECT name FROM people
