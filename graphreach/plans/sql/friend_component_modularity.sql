-- Modularity of the undirected friend graph split into its connected components.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
u AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
walk(id, comp) AS (SELECT id, id FROM v
                   UNION SELECT u.b, walk.comp FROM walk JOIN u ON u.a = walk.id WHERE walk.comp < u.b),
lab AS (SELECT id, min(comp) AS component FROM walk GROUP BY id),
ue AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM l WHERE src <> dst),
deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM ue UNION ALL SELECT b FROM ue) GROUP BY id),
m AS (SELECT count(*)::DOUBLE AS m FROM ue),
pc AS (SELECT lab.component,
              sum(coalesce(deg.d, 0)) AS dc
       FROM lab LEFT JOIN deg ON deg.id = lab.id GROUP BY lab.component),
inside AS (SELECT la.component, count(*) AS lc FROM ue JOIN lab la ON la.id = ue.a JOIN lab lb ON lb.id = ue.b
           WHERE la.component = lb.component GROUP BY la.component)
SELECT (SELECT count(DISTINCT component) FROM lab) AS components,
       (SELECT sum(coalesce(inside.lc, 0) / m.m - power(pc.dc / (2 * m.m), 2))
        FROM pc LEFT JOIN inside ON inside.component = pc.component, m WHERE m.m > 0) AS modularity
