-- Number of components of each size.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
u AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
walk(id, comp) AS (SELECT id, id FROM v
                   UNION SELECT u.b, walk.comp FROM walk JOIN u ON u.a = walk.id WHERE walk.comp < u.b),
lab AS (SELECT id, min(comp) AS component FROM walk GROUP BY id)
SELECT size, count(*) AS components FROM (SELECT component, count(*) AS size FROM lab GROUP BY component) GROUP BY size
