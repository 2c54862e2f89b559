-- Distinct member rows of both splits, chosen fields.
SELECT split, user_id, review_count, average_stars, votes FROM (SELECT DISTINCT * FROM members)
