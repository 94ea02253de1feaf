WITH t AS (
    SELECT customer_id, txn_date, lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS txn_type, txn_amount
    FROM customer_transactions
)
SELECT customer_id, txn_date, txn_type, txn_amount
FROM t
WHERE txn_date IS NOT NULL
  AND txn_type IN ('deposit', 'purchase', 'withdrawal')
  AND txn_amount IS NOT NULL AND txn_amount > 0
