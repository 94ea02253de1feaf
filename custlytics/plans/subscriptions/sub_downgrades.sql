WITH k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
),
r AS (
    SELECT plan_id,
           lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan
    FROM k
)
SELECT (count(*) FILTER (WHERE plan_id = 2 AND next_plan = 1))::BIGINT AS downgrades
FROM r
