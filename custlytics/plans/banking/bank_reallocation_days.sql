WITH s AS (
    SELECT DISTINCT customer_id, node_id, start_date, end_date
    FROM customer_nodes
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
),
d AS (SELECT customer_id, node_id, sum(end_date - start_date) AS days FROM s GROUP BY customer_id, node_id),
t AS (SELECT sum(days)::HUGEINT AS total, count(*)::HUGEINT AS pairs FROM d)
SELECT CASE WHEN pairs > 0 THEN (sign(total) * ((2 * abs(total) + pairs) // (2 * pairs)))::DOUBLE END AS avg_days
FROM t
