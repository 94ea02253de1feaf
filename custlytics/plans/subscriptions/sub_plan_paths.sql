WITH k AS (
    SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date IS NOT NULL
),
o AS (
    SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan
    FROM k
),
c AS (
    SELECT customer_id, string_agg(plan_name, ' > ' ORDER BY start_date, plan_id) AS path
    FROM o
    WHERE prev_plan IS NULL OR prev_plan <> plan_id
    GROUP BY customer_id
),
g AS (SELECT path, count(*) AS customers FROM c GROUP BY path),
t AS (SELECT sum(customers)::HUGEINT AS total FROM g)
SELECT g.path, g.customers::BIGINT AS customers,
       ((2 * 100 * g.customers::HUGEINT * 100 + t.total) // (2 * t.total))::DOUBLE / 100 AS pct
FROM g, t
