-- Reviews of popular businesses.
WITH RECURSIVE
rv AS (SELECT DISTINCT ON (review_id) review_id, business_id, user_id, created_at FROM business_reviews),
cnt AS (SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id),
pop AS (SELECT business_id FROM cnt WHERE reviews > 200),
prv AS (SELECT rv.* FROM rv WHERE business_id IN (SELECT business_id FROM pop))
SELECT review_id, business_id, user_id FROM prv
