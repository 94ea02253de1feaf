SELECT r.region_name, count(DISTINCT n.customer_id)::BIGINT AS customers
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_name
