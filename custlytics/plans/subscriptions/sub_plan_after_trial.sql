WITH n AS (SELECT count(DISTINCT customer_id) AS n FROM subscriptions),
r AS (
    SELECT customer_id, plan_id,
           lead(plan_id) OVER (PARTITION BY customer_id
                               ORDER BY start_date ASC NULLS LAST, plan_id ASC NULLS LAST) AS next_plan
    FROM subscriptions
),
t AS (
    SELECT next_plan AS plan_id, count(DISTINCT customer_id) AS customers
    FROM r
    WHERE plan_id = 0 AND next_plan IS NOT NULL
    GROUP BY next_plan
)
SELECT t.plan_id::INTEGER AS plan_id, p.plan_name, t.customers::BIGINT AS customers,
       CASE WHEN n.n > 0 THEN (100 * t.customers)::DOUBLE / n.n END AS pct
FROM t LEFT JOIN plans p ON t.plan_id = p.plan_id, n
