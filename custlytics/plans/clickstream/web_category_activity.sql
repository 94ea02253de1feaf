SELECT p.product_category,
       (count(*) FILTER (WHERE e.event_type = 1))::BIGINT AS views,
       (count(*) FILTER (WHERE e.event_type = 2))::BIGINT AS cart_adds
FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE p.product_category IS NOT NULL
GROUP BY p.product_category
