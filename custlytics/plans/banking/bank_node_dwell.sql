WITH s AS (
    SELECT DISTINCT customer_id, node_id, start_date, end_date
    FROM customer_nodes
    WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
)
SELECT customer_id, node_id, count(*)::BIGINT AS stays, sum(end_date - start_date)::BIGINT AS total_days
FROM s
GROUP BY customer_id, node_id
