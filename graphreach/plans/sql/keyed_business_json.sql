-- Latest training version of each business.
SELECT business_id, r.stars, r.name, r.review_count, r.categories, r.city FROM (
  SELECT business_id, arg_max_null({'stars': stars, 'name': name, 'review_count': review_count,
                                    'categories': categories, 'city': city}, updated_at) AS r
  FROM businesses WHERE split = 'training' GROUP BY business_id)
