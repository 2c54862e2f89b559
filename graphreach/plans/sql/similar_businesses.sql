-- For each business, the ten with the most similar sets of customers.
WITH
c AS (SELECT DISTINCT business_id, user_id FROM business_reviews),
n AS (SELECT business_id, count(*) AS n FROM c GROUP BY ALL),
p AS (SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared FROM c a JOIN c b USING (user_id)
      WHERE a.business_id <> b.business_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.business_id = p.business_id JOIN n y ON y.business_id = similar_id),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id) AS rank FROM s)
SELECT business_id, CAST(rank AS INT) AS rank, similar_id, shared, similarity FROM r WHERE rank <= 10
