WITH t AS (
    SELECT customer_id, txn_date, lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS kind, txn_amount AS amount
    FROM customer_transactions
),
v AS (
    SELECT *, CASE WHEN kind = 'deposit' THEN amount ELSE -amount END AS net
    FROM t WHERE kind IN ('deposit', 'purchase', 'withdrawal') AND amount > 0
),
d AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2020-04-30', INTERVAL 1 DAY))::DATE AS day),
n AS (SELECT customer_id, txn_date, sum(net) AS net FROM v GROUP BY ALL),
o AS (SELECT customer_id, coalesce(sum(net) FILTER (WHERE txn_date < DATE '2020-01-01'), 0) AS opened FROM v GROUP BY ALL),
b AS (
    SELECT o.customer_id, d.day,
           o.opened + sum(coalesce(n.net, 0)) OVER (PARTITION BY o.customer_id ORDER BY d.day) AS balance
    FROM o CROSS JOIN d LEFT JOIN n ON n.customer_id = o.customer_id AND n.txn_date = d.day
),
m AS (
    SELECT customer_id, last_day(day) AS month_end, arg_max(balance, day) AS closing, min(balance) AS lowest,
           sum(balance) AS total, count(*) AS days
    FROM b GROUP BY ALL
),
a AS (
    SELECT customer_id, last_day(txn_date) AS month_end,
           coalesce(sum(amount) FILTER (WHERE kind = 'deposit'), 0) AS deposits,
           coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS purchases,
           coalesce(sum(amount) FILTER (WHERE kind = 'withdrawal'), 0) AS withdrawals
    FROM v GROUP BY ALL
)
SELECT m.customer_id, m.month_end,
       (m.closing - coalesce(a.deposits - a.purchases - a.withdrawals, 0))::BIGINT AS opening_balance,
       coalesce(a.deposits, 0)::BIGINT AS deposits, coalesce(a.purchases, 0)::BIGINT AS purchases,
       coalesce(a.withdrawals, 0)::BIGINT AS withdrawals,
       m.closing::BIGINT AS closing_balance, m.lowest::BIGINT AS lowest_balance,
       sign(m.total) * ((200 * abs(m.total) + m.days) // (2 * m.days))::DOUBLE / 100 AS average_balance
FROM m LEFT JOIN a ON a.customer_id = m.customer_id AND a.month_end = m.month_end
