SELECT DISTINCT customer_id, plan_id, start_date
FROM subscriptions
WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL
  AND plan_id IN (SELECT plan_id FROM plans)
