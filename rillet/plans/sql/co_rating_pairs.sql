-- Every pair of rating rows of one user on items a < b.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
