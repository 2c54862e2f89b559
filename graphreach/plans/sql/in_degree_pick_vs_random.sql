-- Random-member trials for the in-degree picks.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
rv AS (SELECT DISTINCT ON (review_id) review_id, business_id, user_id, created_at FROM business_reviews),
cnt AS (SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id),
pop AS (SELECT business_id FROM cnt WHERE reviews > 200),
prv AS (SELECT rv.* FROM rv WHERE business_id IN (SELECT business_id FROM pop)),
ind AS (SELECT dst AS id, count(*) AS in_degree FROM l GROUP BY dst),
sc AS (SELECT prv.business_id, prv.user_id, ind.in_degree FROM prv JOIN ind ON prv.user_id = ind.id),
picks AS (SELECT DISTINCT sc.business_id, sc.user_id FROM sc JOIN (SELECT business_id, max(in_degree) AS best FROM sc GROUP BY business_id) m ON sc.business_id = m.business_id AND sc.in_degree = m.best),
pairs AS (SELECT DISTINCT l1.src AS a, l2.dst AS c FROM l l1 JOIN l l2 ON l1.dst = l2.src),
rc AS (SELECT v.id, count(pairs.c) AS reach FROM v LEFT JOIN pairs ON pairs.a = v.id GROUP BY v.id),
tr AS (SELECT row_number() OVER (ORDER BY business_id, user_id) - 1 AS trial, business_id, user_id FROM picks),
pos AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p FROM v),
drawn AS (SELECT tr.*, pos.id AS random_id FROM tr JOIN pos
  ON pos.p = ('0x' || substr(md5(CAST(tr.trial AS VARCHAR)), 1, 8))::BIGINT % (SELECT count(*) FROM v)),
res AS (SELECT drawn.trial, drawn.business_id, drawn.user_id, a.reach, drawn.random_id, b.reach AS random_reach,
  a.reach > b.reach AS won FROM drawn JOIN rc a ON a.id = drawn.user_id JOIN rc b ON b.id = drawn.random_id)
SELECT * FROM res
