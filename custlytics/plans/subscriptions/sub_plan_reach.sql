WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
c AS (
    SELECT s.plan_id, count(DISTINCT s.customer_id) AS customers
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date <= DATE '2020-12-31' AND s.plan_id <> 0
    GROUP BY s.plan_id
)
SELECT c.plan_id::INTEGER AS plan_id, c.customers::BIGINT AS customers,
       CASE WHEN n.n > 0
            THEN ((2 * 100 * c.customers::HUGEINT * 10 + n.n) // (2 * n.n))::DOUBLE / 10
       END AS pct
FROM c, n
