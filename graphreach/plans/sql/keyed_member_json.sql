-- Latest training version of each member.
SELECT user_id, r.review_count, r.average_stars, r.votes FROM (
  SELECT user_id, arg_max_null({'review_count': review_count, 'average_stars': average_stars, 'votes': votes}, updated_at) AS r
  FROM members WHERE split = 'training' GROUP BY user_id)
