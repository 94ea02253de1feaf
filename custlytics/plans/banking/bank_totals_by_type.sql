SELECT txn_type, count(customer_id)::BIGINT AS txns, sum(txn_amount)::BIGINT AS amount
FROM customer_transactions
GROUP BY txn_type
