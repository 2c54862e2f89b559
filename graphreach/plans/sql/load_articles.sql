-- Article rows that fit the declared text widths.
SELECT * FROM articles WHERE (length(article_contentid) <= 20 OR article_contentid IS NULL) AND (length(article_lan) <= 5 OR article_lan IS NULL) AND (length(article_publisher) <= 30 OR article_publisher IS NULL)
