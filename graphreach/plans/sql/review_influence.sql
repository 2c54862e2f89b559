-- Followers who first reviewed a business strictly later than the reviewer they follow.
WITH
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v) AND src <> dst),
f AS (SELECT business_id, user_id, min(created_at) AS at FROM business_reviews GROUP BY ALL),
n AS (SELECT dst, count(*) AS followers FROM l GROUP BY dst)
SELECT u.business_id, u.user_id, any_value(n.followers) AS followers, count(*) AS later
FROM f u JOIN l ON l.dst = u.user_id JOIN f w ON w.user_id = l.src AND w.business_id = u.business_id AND w.at > u.at
JOIN n ON n.dst = u.user_id GROUP BY u.business_id, u.user_id
