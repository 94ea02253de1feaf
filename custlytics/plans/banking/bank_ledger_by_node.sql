WITH t AS (SELECT row_number() OVER () AS entry, * FROM customer_transactions),
r AS (
    SELECT t.entry, t.customer_id, t.txn_amount, n.node_id, n.region_id,
           row_number() OVER (PARTITION BY t.entry
                              ORDER BY n.start_date DESC NULLS LAST, n.node_id DESC, n.region_id DESC) AS rn
    FROM t LEFT JOIN customer_nodes n ON n.customer_id = t.customer_id AND n.start_date <= t.txn_date
)
SELECT r.region_id, r.node_id, g.region_name, count(*)::BIGINT AS entries,
       count(DISTINCT r.customer_id)::BIGINT AS customers, sum(r.txn_amount)::BIGINT AS amount
FROM r LEFT JOIN regions g ON r.region_id = g.region_id
WHERE r.rn = 1
GROUP BY r.region_id, r.node_id, g.region_name
