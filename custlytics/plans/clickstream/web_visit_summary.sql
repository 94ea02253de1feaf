WITH v AS (
    SELECT visit_id,
           min(cookie_id) AS cookie_id,
           min(event_time) AS visit_start,
           max(event_time) AS visit_end,
           count(DISTINCT sequence_number) AS events,
           count(DISTINCT sequence_number) FILTER (WHERE event_type = 1) AS page_views,
           count(DISTINCT sequence_number) FILTER (WHERE event_type = 2) AS cart_adds,
           count(DISTINCT sequence_number) FILTER (WHERE event_type = 4) AS ad_impressions,
           count(DISTINCT sequence_number) FILTER (WHERE event_type = 5) AS ad_clicks,
           coalesce(bool_or(event_type = 3), false) AS purchase
    FROM web_events
    GROUP BY visit_id
),
o AS (SELECT cookie_id, min(user_id) AS user_id FROM users WHERE cookie_id IS NOT NULL GROUP BY cookie_id)
SELECT v.visit_id, v.cookie_id, o.user_id, v.visit_start, v.visit_end,
       v.events::BIGINT AS events, v.page_views::BIGINT AS page_views, v.cart_adds::BIGINT AS cart_adds,
       v.ad_impressions::BIGINT AS ad_impressions, v.ad_clicks::BIGINT AS ad_clicks, v.purchase
FROM v LEFT JOIN o ON v.cookie_id = o.cookie_id
