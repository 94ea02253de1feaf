WITH t AS (SELECT customer_id, start_date AS d FROM subscriptions WHERE plan_id = 0 AND start_date IS NOT NULL),
a AS (SELECT customer_id, start_date AS d FROM subscriptions WHERE plan_id = 3 AND start_date IS NOT NULL),
p AS (SELECT sum(a.d - t.d)::HUGEINT AS gap, count(*)::HUGEINT AS pairs FROM t JOIN a ON t.customer_id = a.customer_id)
SELECT CASE WHEN pairs > 0
            THEN (sign(gap) * ((2 * abs(gap) + pairs) // (2 * pairs)))::DOUBLE
       END AS avg_days
FROM p
