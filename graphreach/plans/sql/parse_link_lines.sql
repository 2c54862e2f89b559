-- Links of an edge-list text file, one per line that holds one.
WITH RECURSIVE
t AS (SELECT list_filter(regexp_split_to_array(line, '[ 	\r\n]+'), lambda x: x <> '') AS tok FROM link_lines)
SELECT tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) >= 2 AND NOT starts_with(tok[1], '#')
