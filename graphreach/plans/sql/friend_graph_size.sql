-- Vertices and links of the friend graph.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM l) AS links
