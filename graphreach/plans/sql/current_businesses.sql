-- Latest version of every business.
SELECT r.business_id, r.name, r.stars, r.review_count, r.categories, r.city, r.split, r.updated_at FROM (
  SELECT arg_max_null(b, updated_at) AS r FROM businesses b GROUP BY business_id)
