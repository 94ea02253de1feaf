WITH u AS (SELECT user_id, count(cookie_id) AS n FROM users GROUP BY user_id),
t AS (SELECT sum(n)::HUGEINT AS s, count(*)::HUGEINT AS c FROM u)
SELECT CASE WHEN c > 0 THEN ((2 * s + c) // (2 * c))::DOUBLE END AS avg_cookies
FROM t
