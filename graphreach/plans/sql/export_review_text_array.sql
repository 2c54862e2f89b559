-- One row per training review, with text.
SELECT DISTINCT review_id, business_id, user_id, stars, text FROM business_reviews WHERE split = 'training'
