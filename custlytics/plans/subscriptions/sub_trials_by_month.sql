SELECT month(s.start_date)::INTEGER AS month_number, count(*)::BIGINT AS trials
FROM subscriptions s
JOIN plans p ON s.plan_id = p.plan_id
WHERE s.plan_id = 0
GROUP BY 1
ORDER BY 1 NULLS LAST
