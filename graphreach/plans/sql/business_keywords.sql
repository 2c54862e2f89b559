-- The ten words of each business with the highest count times inverse frequency among businesses.
WITH
r AS (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM business_reviews),
w AS (SELECT DISTINCT review_id, business_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS word FROM r),
c AS (SELECT business_id, word, count(*) AS reviews FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM c GROUP BY word),
s AS (SELECT c.*, reviews * ln((SELECT count(DISTINCT business_id) FROM c) / n) AS score FROM c JOIN n USING (word)),
k AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 10) DESC, word) AS rank FROM s WHERE score > 0)
SELECT business_id, CAST(rank AS INT) AS rank, word, reviews, score FROM k WHERE rank <= 10
