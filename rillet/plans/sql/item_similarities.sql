-- Cosine score and support of every item pair sharing a rater.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
s AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.rating * b.rating) AS xy,
           sum(a.rating * a.rating) AS xx, sum(b.rating * b.rating) AS yy, count(*) AS strength
    FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY 1, 2
)
SELECT item_a, item_b, round(CASE WHEN sqrt(xx) * sqrt(yy) <> 0 THEN xy / (sqrt(xx) * sqrt(yy)) ELSE 0 END, 12) AS score, strength::BIGINT AS strength FROM s
