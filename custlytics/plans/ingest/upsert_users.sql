SELECT user_id, cookie_id, min(start_date) AS start_date
FROM users
WHERE cookie_id IS NOT NULL
GROUP BY user_id, cookie_id
