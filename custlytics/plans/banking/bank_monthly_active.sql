WITH g AS (
    SELECT customer_id, month(txn_date) AS m,
           count(*) FILTER (WHERE txn_type IS DISTINCT FROM 'deposit') AS a,
           count(*) FILTER (WHERE txn_type IS DISTINCT FROM 'purchase') AS b,
           count(*) FILTER (WHERE txn_type = 'withdrawal') AS w
    FROM customer_transactions
    GROUP BY customer_id, month(txn_date)
)
SELECT m::INTEGER AS month_number, count(DISTINCT customer_id)::BIGINT AS customers
FROM g
WHERE a > 1 AND (b >= 1 OR w >= 1)
GROUP BY m
