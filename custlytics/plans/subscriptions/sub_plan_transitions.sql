WITH k AS (
    SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date IS NOT NULL
)
SELECT customer_id,
       (row_number() OVER w)::INTEGER AS step,
       plan_id, plan_name, start_date,
       lead(plan_id) OVER w AS next_plan_id,
       lead(start_date) OVER w AS next_start_date
FROM k
WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
