-- Edge-list PageRank with damping 0.85 where vertices that receive nothing drop out.
WITH RECURSIVE
t AS (SELECT list_filter(regexp_split_to_array(line, '[ 	\r\n]+'), lambda x: x <> '') AS tok FROM link_lines),
el AS (SELECT tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) >= 2 AND NOT starts_with(tok[1], '#')),
od AS (SELECT src AS id, count(*) AS d FROM el GROUP BY src),
r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM el),
r1 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r0 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r2 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r1 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r3 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r2 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r4 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r3 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r5 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r4 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r6 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r5 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r7 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r6 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r8 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r7 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r9 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r8 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst),
r10 AS (SELECT el.dst AS id, 0.15 + 0.85 * sum(p.rank / od.d) AS rank FROM el JOIN r9 p ON el.src = p.id JOIN od ON el.src = od.id GROUP BY el.dst)
SELECT id, rank FROM r10
