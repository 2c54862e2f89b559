-- Reviewers with the most incoming links per popular business.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
l AS (SELECT DISTINCT src, dst FROM friendships
      WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
rv AS (SELECT DISTINCT ON (review_id) review_id, business_id, user_id, created_at FROM business_reviews),
cnt AS (SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id),
pop AS (SELECT business_id FROM cnt WHERE reviews > 200),
prv AS (SELECT rv.* FROM rv WHERE business_id IN (SELECT business_id FROM pop)),
ind AS (SELECT dst AS id, count(*) AS in_degree FROM l GROUP BY dst),
sc AS (SELECT prv.business_id, prv.user_id, ind.in_degree FROM prv JOIN ind ON prv.user_id = ind.id)
SELECT DISTINCT sc.business_id, sc.user_id, sc.in_degree FROM sc
JOIN (SELECT business_id, max(in_degree) AS best FROM sc GROUP BY business_id) m
  ON sc.business_id = m.business_id AND sc.in_degree = m.best
