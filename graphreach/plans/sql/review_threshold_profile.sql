-- Businesses surviving each threshold.
WITH RECURSIVE
rv AS (SELECT DISTINCT review_id, business_id FROM business_reviews),
cnt AS (SELECT business_id, count(*) AS reviews FROM rv GROUP BY business_id),
t AS (SELECT unnest([0, 20, 100, 200, 500, 1000]) AS threshold)
SELECT CAST(threshold AS INTEGER) AS threshold, (SELECT count(*) FROM cnt WHERE reviews > t.threshold) AS businesses FROM t
