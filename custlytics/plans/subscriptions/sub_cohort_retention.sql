WITH k AS (
    SELECT s.customer_id, s.plan_id, s.start_date
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
    WHERE s.start_date IS NOT NULL
),
c AS (SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month FROM k GROUP BY customer_id),
m AS (
    SELECT c.customer_id, c.cohort_month, i.n AS months_since,
           last_day((c.cohort_month + to_months(i.n::INTEGER))::DATE) AS month_end
    FROM c JOIN range(0, 1200) i(n)
      ON c.cohort_month + to_months(i.n::INTEGER) <= (SELECT date_trunc('month', max(start_date)) FROM k)
),
f AS (
    SELECT m.cohort_month, m.months_since, m.customer_id, k.plan_id,
           row_number() OVER (PARTITION BY m.customer_id, m.months_since
                              ORDER BY k.start_date DESC, k.plan_id DESC) AS rn
    FROM m JOIN k ON k.customer_id = m.customer_id AND k.start_date <= m.month_end
),
g AS (
    SELECT cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (WHERE plan_id <> 4) AS retained
    FROM f WHERE rn = 1 GROUP BY ALL
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size::BIGINT AS cohort_size,
       retained::BIGINT AS retained,
       ((2000 * retained + cohort_size) // (2 * cohort_size))::DOUBLE / 10 AS retained_pct
FROM g
