-- Distinct two-hop starts.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
pairs AS (SELECT DISTINCT l1.src AS a, l2.dst AS c FROM l l1 JOIN l l2 ON l1.dst = l2.src)
SELECT v.id, count(pairs.a) AS audience FROM v LEFT JOIN pairs ON pairs.c = v.id GROUP BY v.id
