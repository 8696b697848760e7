-- Rating rows with a readable rating.
SELECT user_id, item_id, rating, epoch_s FROM ratings WHERE rating IS NOT NULL
