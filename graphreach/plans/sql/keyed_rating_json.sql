-- Training rating lookup: 'user_id,business_id' to the stars of the latest review.
SELECT user_id || ',' || business_id AS key, arg_max_null(stars, (created_at, review_id)) AS stars
FROM business_reviews WHERE split = 'training' GROUP BY user_id, business_id
