SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date
FROM customer_nodes
WHERE customer_id IS NOT NULL AND region_id IS NOT NULL AND node_id IS NOT NULL
  AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND region_id IN (SELECT region_id FROM regions)
  AND end_date >= start_date
