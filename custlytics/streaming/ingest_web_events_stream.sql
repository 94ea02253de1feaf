SELECT DISTINCT visit_id, sequence_number, cookie_id, page_id, event_type, event_time
FROM web_events
WHERE page_id IN (SELECT page_id FROM page_hierarchy)
  AND event_type IN (SELECT event_type FROM event_identifier)
