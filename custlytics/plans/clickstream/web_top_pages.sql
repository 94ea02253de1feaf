SELECT p.page_id, p.page_name, count(*)::BIGINT AS events
FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
GROUP BY p.page_id, p.page_name
ORDER BY events DESC, p.page_id
LIMIT 3
