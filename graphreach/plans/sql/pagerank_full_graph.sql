-- PageRank, 20 rounds, whole graph.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
od AS (SELECT src AS id, count(*) AS d FROM l GROUP BY src),
r0 AS (SELECT id, 1.0::DOUBLE AS pagerank FROM v),
r1 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r0 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r2 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r1 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r3 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r2 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r4 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r3 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r5 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r4 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r6 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r5 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r7 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r6 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r8 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r7 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r9 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r8 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r10 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r9 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r11 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r10 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r12 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r11 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r13 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r12 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r14 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r13 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r15 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r14 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r16 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r15 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r17 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r16 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r18 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r17 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r19 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r18 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id),
r20 AS (SELECT v.id, 0.01 + 0.99 * coalesce(s.x, 0) AS pagerank FROM v LEFT JOIN (SELECT e.dst AS id, sum(p.pagerank / od.d) AS x FROM l e JOIN r19 p ON e.src = p.id JOIN od ON e.src = od.id GROUP BY e.dst) s ON v.id = s.id)
SELECT id, pagerank FROM r20
