-- Edge-list lines that hold no link, with the reason.
WITH t AS (SELECT line, list_filter(regexp_split_to_array(line, '[ 	\r\n]+'), lambda x: x <> '') AS tok FROM link_lines)
SELECT line, CASE WHEN len(tok) < 2 THEN 'fewer than two tokens' ELSE 'comment line' END AS reason
FROM t WHERE len(tok) < 2 OR starts_with(tok[1], '#')
