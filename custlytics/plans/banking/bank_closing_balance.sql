WITH t AS (
    SELECT customer_id, txn_date,
           CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -coalesce(txn_amount, 0)
                ELSE coalesce(txn_amount, 0) END AS amt
    FROM customer_transactions
),
s AS (
    SELECT c.customer_id, m.month_end
    FROM (SELECT DISTINCT customer_id FROM customer_transactions) c
    CROSS JOIN (VALUES (DATE '2020-01-31'), (DATE '2020-02-29'), (DATE '2020-03-31'), (DATE '2020-04-30'))
        AS m(month_end)
)
SELECT s.customer_id, s.month_end,
       coalesce(sum(t.amt) FILTER (WHERE date_trunc('month', t.txn_date) = date_trunc('month', s.month_end)), 0)
           ::BIGINT AS net_change,
       coalesce(sum(t.amt) FILTER (WHERE t.txn_date <= s.month_end), 0)::BIGINT AS closing_balance
FROM s LEFT JOIN t ON s.customer_id = t.customer_id
GROUP BY s.customer_id, s.month_end
