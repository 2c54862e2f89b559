-- Outgoing links per member.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))
SELECT src AS id, count(*) AS out_degree FROM l GROUP BY src
