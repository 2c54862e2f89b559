-- The (user, business) pair of every review.
SELECT user_id, business_id FROM (SELECT DISTINCT review_id, user_id, business_id FROM business_reviews)
