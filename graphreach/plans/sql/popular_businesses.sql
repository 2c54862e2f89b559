-- Businesses above 200 reviews.
WITH RECURSIVE
rv AS (SELECT DISTINCT review_id, business_id FROM business_reviews)
SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id HAVING count(*) > 200
