SELECT event_type, count(event_type)::BIGINT AS events FROM web_events GROUP BY event_type
