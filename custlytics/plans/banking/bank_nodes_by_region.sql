SELECT r.region_name, count(DISTINCT n.node_id)::BIGINT AS nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_name
