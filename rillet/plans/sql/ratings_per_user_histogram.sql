-- How many users gave each number of rating rows.
SELECT c AS ratings_per_user, count(*)::BIGINT AS users
FROM (SELECT user_id, count(*)::BIGINT AS c FROM ratings GROUP BY user_id)
GROUP BY c
ORDER BY c
