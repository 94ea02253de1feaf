SELECT count(DISTINCT node_id)::BIGINT AS nodes
FROM customer_nodes
