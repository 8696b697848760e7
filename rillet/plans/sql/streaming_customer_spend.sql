-- Final running spend per customer of the purchase stream.
SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
FROM purchases
WHERE amount IS NOT NULL
GROUP BY customer_id
