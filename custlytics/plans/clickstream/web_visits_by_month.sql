SELECT month(event_time)::INTEGER AS month_number, count(DISTINCT visit_id)::BIGINT AS visits
FROM web_events
GROUP BY 1
ORDER BY 1
