WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date <= DATE '2020-12-31'
),
r AS (
    SELECT customer_id, plan_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM k
),
c AS (SELECT plan_id, count(*) AS customers FROM r WHERE rn = 1 GROUP BY plan_id)
SELECT c.plan_id::INTEGER AS plan_id, p.plan_name, c.customers::BIGINT AS customers,
       CASE WHEN n.n > 0
            THEN ((2 * 100 * c.customers::HUGEINT * 10 + n.n) // (2 * n.n))::DOUBLE / 10
       END AS pct
FROM c JOIN plans p ON c.plan_id = p.plan_id, n
