-- Top reviewer score per popular business.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
u AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
walk(id, comp) AS (SELECT id, id FROM v
                   UNION SELECT u.b, walk.comp FROM walk JOIN u ON u.a = walk.id WHERE walk.comp < u.b),
lab AS (SELECT id, min(comp) AS component FROM walk GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM lab GROUP BY component),
big AS (SELECT component FROM sizes ORDER BY size DESC, component ASC LIMIT 1),
lv AS (SELECT id FROM lab WHERE component = (SELECT component FROM big)),
ll AS (SELECT src, dst FROM l WHERE src IN (SELECT id FROM lv) AND dst IN (SELECT id FROM lv)),
od AS (SELECT src AS id, count(*) AS d FROM ll GROUP BY src),
r0 AS (SELECT id, 1.0::DOUBLE AS pagerank FROM lv),
r1 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r0 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r2 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r1 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r3 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r2 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r4 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r3 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r5 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r4 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r6 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r5 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r7 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r6 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r8 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r7 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r9 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r8 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
r10 AS (SELECT lv.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM lv LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM ll e JOIN r9 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON lv.id = s.id),
rv AS (SELECT DISTINCT ON (review_id) review_id, business_id, user_id, created_at FROM business_reviews),
cnt AS (SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id),
pop AS (SELECT business_id FROM cnt WHERE reviews > 200),
prv AS (SELECT rv.* FROM rv WHERE business_id IN (SELECT business_id FROM pop)),
sc AS (SELECT prv.review_id, prv.business_id, prv.user_id, prv.created_at, r10.pagerank FROM prv JOIN r10 ON prv.user_id = r10.id)
SELECT business_id, max(pagerank) AS max_pagerank FROM sc GROUP BY business_id
