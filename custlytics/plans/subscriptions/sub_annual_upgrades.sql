SELECT count(DISTINCT customer_id)::BIGINT AS customers
FROM subscriptions
WHERE plan_id = 3 AND start_date < DATE '2020-12-31'
