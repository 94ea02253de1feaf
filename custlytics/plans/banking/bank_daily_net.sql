SELECT customer_id, txn_date, last_day(txn_date) AS month_end,
       sum(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount ELSE txn_amount END)::BIGINT
           AS net_amount
FROM customer_transactions
GROUP BY customer_id, txn_date
