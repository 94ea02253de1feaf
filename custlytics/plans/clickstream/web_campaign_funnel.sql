WITH e AS (SELECT DISTINCT visit_id, sequence_number, event_type, event_time FROM web_events),
v AS (
    SELECT visit_id, min(event_time)::DATE AS day, count(*) FILTER (WHERE event_type = 2) AS adds,
           bool_or(coalesce(event_type = 3, false)) AS bought
    FROM e GROUP BY visit_id
)
SELECT c.campaign_id, c.campaign_name, c.start_date, c.end_date, count(v.visit_id)::BIGINT AS visits,
       coalesce(sum(v.adds), 0)::BIGINT AS cart_adds, (count(*) FILTER (WHERE v.bought))::BIGINT AS purchases
FROM campaign_identifier c LEFT JOIN v ON v.day BETWEEN c.start_date AND c.end_date
GROUP BY c.campaign_id, c.campaign_name, c.start_date, c.end_date
