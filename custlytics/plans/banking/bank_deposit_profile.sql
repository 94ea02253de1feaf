WITH c AS (
    SELECT customer_id, count(*) AS n, sum(txn_amount)::HUGEINT AS s, count(txn_amount)::HUGEINT AS k
    FROM customer_transactions
    WHERE txn_type = 'deposit'
    GROUP BY customer_id
),
m AS (
    SELECT n, CASE WHEN k > 0 THEN sign(s) * ((2 * abs(s) + k) // (2 * k)) END AS mean_amount
    FROM c
),
t AS (
    SELECT sum(n)::HUGEINT AS sn, count(*)::HUGEINT AS cn,
           sum(mean_amount)::HUGEINT AS sm, count(mean_amount)::HUGEINT AS cm
    FROM m
)
SELECT CASE WHEN cn > 0 THEN ((2 * sn + cn) // (2 * cn))::DOUBLE END AS avg_deposits,
       CASE WHEN cm > 0 THEN (sign(sm) * ((2 * abs(sm) + cm) // (2 * cm)))::DOUBLE END AS avg_amount
FROM t
