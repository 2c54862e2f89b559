-- One row per review of both splits.
SELECT DISTINCT review_id, split, user_id, business_id, stars FROM business_reviews
