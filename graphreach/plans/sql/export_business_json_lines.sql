-- Distinct business rows of both splits, chosen fields.
SELECT split, business_id, stars, name, review_count, categories, city FROM (SELECT DISTINCT * FROM businesses)
