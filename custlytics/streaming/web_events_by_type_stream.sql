WITH d AS (SELECT DISTINCT visit_id, sequence_number, event_type FROM web_events)
SELECT event_type, count(*)::BIGINT AS events
FROM d
GROUP BY event_type
