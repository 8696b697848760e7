-- Per-customer spend as report lines, smallest total first.
SELECT row_number() OVER (ORDER BY total, customer_id)::BIGINT AS pos,
       printf('%05d', customer_id) || ' => $' || CAST(total AS VARCHAR) AS line
FROM (
    SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total
    FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id
)
ORDER BY pos
