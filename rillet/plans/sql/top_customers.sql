-- The ten customers with the largest totals.
SELECT row_number() OVER (ORDER BY total DESC, customer_id)::INTEGER AS rank, customer_id, total
FROM (
    SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
    FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
)
ORDER BY total DESC, customer_id
LIMIT 10
