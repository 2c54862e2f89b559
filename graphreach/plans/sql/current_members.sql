-- Latest version of every member.
SELECT r.user_id, r.name, r.review_count, r.average_stars, r.votes, r.member_since, r.split, r.updated_at FROM (
  SELECT arg_max_null(m, updated_at) AS r FROM members m GROUP BY user_id)
