-- Customer and exact amount of purchase lines that hold an amount.
SELECT customer_id, amount FROM purchases WHERE amount IS NOT NULL
