WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
),
r AS (
    SELECT customer_id, plan_id,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY start_date ASC NULLS LAST, plan_id ASC) AS rn
    FROM k
),
c AS (SELECT count(DISTINCT customer_id) AS churned FROM r WHERE rn = 2 AND plan_id = 4)
SELECT c.churned::BIGINT AS churned,
       CASE WHEN n.n > 0
            THEN ((2 * 100 * c.churned::HUGEINT + n.n) // (2 * n.n))::DOUBLE
       END AS churn_pct
FROM c, n
