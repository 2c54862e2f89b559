-- Matrix files that are not well formed, with the first failing check.
WITH RECURSIVE
f AS (SELECT file_name, list_filter(regexp_split_to_array(body, '\r\n|\r|\n'), lambda x: trim(x, ' 	') <> '') AS lines
      FROM adjacency_files),
p AS (SELECT file_name,
             CASE WHEN regexp_full_match(trim(lines[1], ' 	'), '[0-9]{1,9}') THEN CAST(trim(lines[1], ' 	') AS INTEGER) END AS n,
             list_transform(lines[2:], lambda r: regexp_split_to_array(trim(r, ' 	'), '[ 	]+')) AS cells
      FROM f)
SELECT file_name, reason FROM (
  SELECT file_name,
         CASE WHEN n IS NULL OR n < 1 THEN 'size line is not a positive integer'
              WHEN len(cells) <> n THEN 'row count differs from size'
              WHEN NOT list_bool_and(list_transform(cells, lambda r: len(r) = n)) THEN 'row with wrong number of cells'
              WHEN NOT list_bool_and(list_transform(cells, lambda r: list_bool_and(list_transform(r, lambda c: c IN ('0', '1')))))
                   THEN 'cell other than 0 or 1' END AS reason
  FROM p) WHERE reason IS NOT NULL
