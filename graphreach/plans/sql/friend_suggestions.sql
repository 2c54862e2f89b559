-- For each member, the ten members most followed by those they follow.
WITH
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
via AS (SELECT l1.src AS id, l2.dst AS suggested, count(*) AS via FROM l l1 JOIN l l2 ON l1.dst = l2.src
        WHERE l1.src <> l2.dst AND (l1.src, l2.dst) NOT IN (SELECT (src, dst) FROM l) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY via DESC, suggested) AS INT) AS rank FROM via)
SELECT id, rank, suggested, via FROM ranked WHERE rank <= 10
