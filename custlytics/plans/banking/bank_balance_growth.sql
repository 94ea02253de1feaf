WITH t AS (
    SELECT customer_id, txn_date,
           CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -coalesce(txn_amount, 0)
                ELSE coalesce(txn_amount, 0) END AS amt
    FROM customer_transactions
),
c AS (
    SELECT customer_id,
           coalesce(sum(amt) FILTER (WHERE txn_date <= DATE '2020-01-31'), 0) AS a,
           coalesce(sum(amt) FILTER (WHERE txn_date <= DATE '2020-04-30'), 0) AS z
    FROM t
    GROUP BY customer_id
),
g AS (
    SELECT count(*)::HUGEINT AS customers,
           (count(*) FILTER (WHERE a <> 0 AND 100 * (z - a) > 5 * abs(a)))::HUGEINT AS grown
    FROM c
)
SELECT customers::BIGINT AS customers, grown::BIGINT AS grown,
       CASE WHEN customers > 0
            THEN ((2 * 100 * grown * 100 + customers) // (2 * customers))::DOUBLE / 100
       END AS grown_pct
FROM g
