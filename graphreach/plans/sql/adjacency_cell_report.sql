-- Diagonal ones and asymmetric cell pairs of accepted matrix files.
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
cell AS (SELECT ok.file_name, i, j, ok.cells[i][j] AS c, ok.cells[j][i] AS t FROM ok, range(1, ok.n + 1) t1(i), range(1, ok.n + 1) t2(j))
SELECT file_name, 'diagonal' AS kind, CAST(i AS INTEGER) AS row, CAST(j AS INTEGER) AS col FROM cell WHERE i = j AND c = '1'
UNION ALL
SELECT file_name, 'asymmetric', CAST(i AS INTEGER), CAST(j AS INTEGER) FROM cell WHERE i < j AND c <> t
