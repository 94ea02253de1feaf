WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
c AS (
    SELECT count(DISTINCT s.customer_id) AS churned
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.plan_id = 4
)
SELECT c.churned::BIGINT AS churned,
       CASE WHEN n.n > 0
            THEN ((2 * 100 * c.churned::HUGEINT * 10 + n.n) // (2 * n.n))::DOUBLE / 10
       END AS churn_pct
FROM c, n
