-- Two-link walks from each member.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
od AS (SELECT src AS id, count(*) AS d FROM l GROUP BY src)
SELECT v.id, coalesce((SELECT sum(od.d) FROM l JOIN od ON l.dst = od.id WHERE l.src = v.id), 0)::BIGINT AS paths FROM v
