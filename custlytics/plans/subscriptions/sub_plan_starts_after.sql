SELECT s.plan_id::INTEGER AS plan_id, p.plan_name, count(*)::BIGINT AS starts
FROM subscriptions s
JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date > DATE '2020-12-31'
GROUP BY s.plan_id, p.plan_name
ORDER BY s.plan_id
