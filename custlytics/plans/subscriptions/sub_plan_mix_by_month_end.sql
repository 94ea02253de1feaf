WITH k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date IS NOT NULL
),
m AS (SELECT last_day(make_date(2020, i::INTEGER, 1)) AS month_end FROM range(1, 13) t(i)),
r AS (
    SELECT m.month_end, k.customer_id, k.plan_id,
           row_number() OVER (PARTITION BY m.month_end, k.customer_id
                              ORDER BY k.start_date DESC, k.plan_id DESC) AS rn
    FROM m JOIN k ON k.start_date <= m.month_end
)
SELECT r.month_end, r.plan_id::INTEGER AS plan_id, p.plan_name, count(*)::BIGINT AS customers
FROM r JOIN plans p ON r.plan_id = p.plan_id
WHERE r.rn = 1
GROUP BY r.month_end, r.plan_id, p.plan_name
