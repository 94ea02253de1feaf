WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
c AS (
    SELECT count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned,
           count(*) FILTER (WHERE plan_id = 4) AS churn_rows
    FROM subscriptions
)
SELECT c.churned::BIGINT AS churned,
       CASE WHEN n.n > 0 THEN (100 * c.churn_rows)::DOUBLE / n.n END AS churn_pct
FROM c, n
