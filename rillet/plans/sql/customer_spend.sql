-- Exact total of the non-null amounts per customer, smallest first.
SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
FROM purchases
WHERE amount IS NOT NULL
GROUP BY customer_id
ORDER BY total, customer_id
