WITH known AS (
    SELECT customer_id, start_date, max(plan_id) AS plan_id
    FROM subscriptions JOIN plans USING (plan_id)
    WHERE start_date IS NOT NULL
    GROUP BY customer_id, start_date
),
held AS (
    SELECT
        *,
        coalesce(
            lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1,
            (SELECT max(start_date) FROM known)
        ) AS until
    FROM known
),
charged AS (
    SELECT
        h.customer_id,
        CAST(h.start_date + to_months(CAST(n.n AS INTEGER)) AS DATE) AS payment_date,
        h.plan_id,
        p.plan_name,
        p.price AS amount,
        h.until
    FROM held h
    JOIN plans p ON p.plan_id = h.plan_id AND p.price > 0
    JOIN range(0, 1200) n(n) ON n.n <= date_diff('month', h.start_date, h.until) AND (h.plan_id <> 3 OR n.n % 12 = 0)
)
SELECT
    customer_id,
    payment_date,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INTEGER) AS payment_number,
    plan_id,
    plan_name,
    amount
FROM charged
WHERE payment_date <= until
