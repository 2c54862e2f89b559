-- Share of members with equal nonzero in- and out-degree.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
i AS (SELECT dst AS id, count(*) AS n FROM l GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM l GROUP BY src)
SELECT (SELECT count(*) FROM i JOIN o ON i.id = o.id WHERE i.n = o.n)::DOUBLE / (SELECT count(*) FROM v) AS fraction
