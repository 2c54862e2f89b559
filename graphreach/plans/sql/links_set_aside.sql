-- Distinct friendship pairs with an end that is not a member, and which end.
WITH v AS (SELECT DISTINCT user_id AS id FROM members),
p AS (SELECT DISTINCT src, dst FROM friendships)
SELECT src, dst, CASE WHEN src NOT IN (SELECT id FROM v) THEN 'unknown src' ELSE 'unknown dst' END AS reason
FROM p WHERE src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v)
