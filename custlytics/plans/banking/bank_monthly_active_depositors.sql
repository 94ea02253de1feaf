WITH g AS (
    SELECT customer_id, month(txn_date) AS m,
           count(*) FILTER (WHERE txn_type = 'deposit') AS deposits,
           count(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS debits
    FROM customer_transactions
    GROUP BY customer_id, month(txn_date)
)
SELECT m::INTEGER AS month_number, count(DISTINCT customer_id)::BIGINT AS customers
FROM g
WHERE deposits > 1 AND debits >= 1
GROUP BY m
