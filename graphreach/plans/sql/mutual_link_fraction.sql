-- Share of links between two members whose reverse link exists.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT count(*) AS links, count(r.src) AS mutual, count(r.src)::DOUBLE / count(*) AS fraction
FROM l LEFT JOIN l r ON r.src = l.dst AND r.dst = l.src WHERE l.src <> l.dst
