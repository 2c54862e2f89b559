-- Sorted neighbours and degree of every vertex.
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
m AS (SELECT file_name, src AS v, dst AS w FROM e UNION ALL SELECT file_name, dst, src FROM e)
SELECT vx.file_name, vx.vertex, coalesce(list_sort(list(m.w) FILTER (WHERE m.w IS NOT NULL)), []::INTEGER[]) AS neighbors,
       CAST(count(m.w) AS INTEGER) AS degree
FROM vx LEFT JOIN m ON m.file_name = vx.file_name AND m.v = vx.vertex GROUP BY vx.file_name, vx.vertex
