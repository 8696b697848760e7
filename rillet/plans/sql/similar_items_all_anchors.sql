-- For every item, its 50 best neighbours with score > 0.97 and support > 1000.
WITH r AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL),
anchors AS (SELECT DISTINCT item_id FROM r),
s AS (
    SELECT a.item_id AS anchor_id, b.item_id AS item_id, sum(a.rating * b.rating) AS xy,
           sum(a.rating * a.rating) AS xx, sum(b.rating * b.rating) AS yy, count(*) AS strength
    FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    WHERE a.item_id IN (SELECT item_id FROM anchors)
    GROUP BY 1, 2
),
scored AS (SELECT anchor_id, item_id, round(CASE WHEN sqrt(xx) * sqrt(yy) <> 0 THEN xy / (sqrt(xx) * sqrt(yy)) ELSE 0 END, 12) AS score, strength::BIGINT AS strength FROM s),
ranked AS (
    SELECT anchor_id, row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, strength DESC, item_id)::INTEGER AS rank,
           item_id, score, strength
    FROM scored WHERE score > 0.97 AND strength > 1000
)
SELECT anchor_id, rank, item_id, score, strength FROM ranked WHERE rank <= 50
