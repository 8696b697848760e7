-- Each distinct rating row once.
SELECT DISTINCT user_id, item_id, rating, epoch_s FROM ratings
