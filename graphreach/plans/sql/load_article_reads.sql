-- Read events that fit the declared text widths.
SELECT * FROM article_reads WHERE (length(user_id) <= 35 OR user_id IS NULL) AND (length(article_contentid) <= 20 OR article_contentid IS NULL)
