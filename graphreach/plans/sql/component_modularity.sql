-- Modularity of each file's split into connected components.
WITH RECURSIVE
f AS (SELECT file_name, list_filter(regexp_split_to_array(body, '\r\n|\r|\n'), lambda x: trim(x, ' 	') <> '') AS lines
      FROM adjacency_files),
p AS (SELECT file_name,
             CASE WHEN regexp_full_match(trim(lines[1], ' 	'), '[0-9]{1,9}') THEN CAST(trim(lines[1], ' 	') AS INTEGER) END AS n,
             list_transform(lines[2:], lambda r: regexp_split_to_array(trim(r, ' 	'), '[ 	]+')) AS cells
      FROM f),
ok AS (SELECT * FROM p
       WHERE n >= 1 AND len(cells) = n
         AND list_bool_and(list_transform(cells, lambda r: len(r) = n))
         AND list_bool_and(list_transform(cells, lambda r: list_bool_and(list_transform(r, lambda c: c IN ('0', '1')))))),
cell AS (SELECT ok.file_name, i, j, ok.cells[i][j] AS c FROM ok, range(1, ok.n + 1) t1(i), range(1, ok.n + 1) t2(j)),
e AS (SELECT DISTINCT file_name, CAST(least(i, j) AS INTEGER) AS src, CAST(greatest(i, j) AS INTEGER) AS dst
      FROM cell WHERE c = '1' AND i <> j),
vx AS (SELECT ok.file_name, CAST(v AS INTEGER) AS vertex FROM ok, range(1, ok.n + 1) t(v)),
m AS (SELECT file_name, src AS v, dst AS w FROM e UNION ALL SELECT file_name, dst, src FROM e),
walk(file_name, vertex, comp) AS (SELECT file_name, vertex, vertex FROM vx
    UNION SELECT m.file_name, m.w, walk.comp FROM walk JOIN m ON m.file_name = walk.file_name AND m.v = walk.vertex
    WHERE walk.comp < m.w),
lab AS (SELECT file_name, vertex, min(comp) AS community FROM walk GROUP BY file_name, vertex),
deg AS (SELECT file_name, v, count(*) AS d FROM m GROUP BY file_name, v),
mm AS (SELECT file_name, count(*)::DOUBLE AS m FROM e GROUP BY file_name),
pc AS (SELECT lab.file_name, lab.community,
        (SELECT count(*) FROM e JOIN lab l1 ON l1.file_name = e.file_name AND l1.vertex = e.src
                               JOIN lab l2 ON l2.file_name = e.file_name AND l2.vertex = e.dst
         WHERE e.file_name = lab.file_name AND l1.community = lab.community AND l2.community = lab.community) AS l,
        sum(coalesce(deg.d, 0)) AS dc
      FROM lab LEFT JOIN deg ON deg.file_name = lab.file_name AND deg.v = lab.vertex
      GROUP BY lab.file_name, lab.community)
SELECT ok.file_name, CAST((SELECT count(*) FROM pc WHERE pc.file_name = ok.file_name) AS INTEGER) AS clusters,
       (SELECT sum(pc.l / mm.m - power(pc.dc / (2 * mm.m), 2)) FROM pc JOIN mm ON mm.file_name = pc.file_name
        WHERE pc.file_name = ok.file_name) AS modularity
FROM ok
