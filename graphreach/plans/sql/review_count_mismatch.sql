-- Businesses whose declared review count is null or differs from the reviews present.
WITH cur AS (SELECT business_id, arg_max_null(review_count, updated_at) AS declared FROM businesses GROUP BY business_id),
cnt AS (SELECT business_id, count(DISTINCT review_id) AS counted FROM business_reviews GROUP BY business_id)
SELECT cur.business_id, cur.declared, coalesce(cnt.counted, 0) AS counted
FROM cur LEFT JOIN cnt ON cur.business_id = cnt.business_id
WHERE cur.declared IS NULL OR cur.declared <> coalesce(cnt.counted, 0)
