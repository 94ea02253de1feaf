WITH known AS (
    SELECT customer_id, plan_id, start_date
    FROM subscriptions JOIN plans USING (plan_id)
    WHERE start_date IS NOT NULL
),
entries AS (
    SELECT customer_id, plan_id, start_date AS entered
    FROM known
    WHERE plan_id IN (1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id DESC) = 1
),
lives AS (
    SELECT
        e.customer_id,
        e.plan_id,
        min(k.start_date) IS NOT NULL AS churned,
        date_diff('month', any_value(entered), coalesce(min(k.start_date), (SELECT max(start_date) FROM known))) AS duration
    FROM entries e
    LEFT JOIN known k ON k.customer_id = e.customer_id AND k.plan_id = 4 AND k.start_date >= e.entered
    GROUP BY e.customer_id, e.plan_id
),
months AS (
    SELECT plan_id, unnest(range(max(duration) + 1)) AS months_since FROM lives GROUP BY plan_id
),
counted AS (
    SELECT
        m.plan_id,
        m.months_since,
        count(*) AS at_risk,
        count(*) FILTER (l.churned AND l.duration = m.months_since) AS churned
    FROM months m JOIN lives l ON l.plan_id = m.plan_id AND l.duration >= m.months_since
    GROUP BY m.plan_id, m.months_since
)
SELECT
    c.plan_id,
    CAST(c.months_since AS INTEGER) AS months_since,
    p.plan_name,
    c.at_risk,
    c.churned,
    100 * product(1 - c.churned / c.at_risk) OVER (PARTITION BY c.plan_id ORDER BY c.months_since) AS subscribed_pct
FROM counted c JOIN plans p USING (plan_id)
