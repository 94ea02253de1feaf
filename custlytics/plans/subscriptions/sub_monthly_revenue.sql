WITH k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date IS NOT NULL
),
span AS (
    SELECT date_trunc('month', min(start_date))::DATE AS a, date_trunc('month', max(start_date))::DATE AS b FROM k
),
m AS (
    SELECT last_day(t.d::DATE) AS month_end
    FROM span, LATERAL (SELECT unnest(generate_series(span.a, span.b, INTERVAL 1 MONTH)) AS d) t
),
r AS (
    SELECT m.month_end, k.customer_id, k.plan_id,
           row_number() OVER (PARTITION BY m.month_end, k.customer_id
                              ORDER BY k.start_date DESC, k.plan_id DESC) AS rn
    FROM m JOIN k ON k.start_date <= m.month_end
),
c AS (SELECT month_end, plan_id, count(*) AS n FROM r WHERE rn = 1 GROUP BY month_end, plan_id)
SELECT c.month_end, c.plan_id::INTEGER AS plan_id, p.plan_name, c.n::BIGINT AS customers,
       (CASE WHEN c.plan_id = 3 THEN (2 * c.n * (p.price * 100)::BIGINT + 12) // 24
             ELSE c.n * (p.price * 100)::BIGINT END::DECIMAL(16, 0) * 0.01)::DECIMAL(18, 2) AS revenue
FROM c JOIN plans p ON c.plan_id = p.plan_id
WHERE p.price IS NOT NULL
