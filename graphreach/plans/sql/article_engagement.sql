-- Reads, distinct readers and total dwell time per article.
SELECT article_contentid, count(*) AS reads, count(DISTINCT user_id) AS readers, sum(dwelltime) AS total_dwell FROM article_reads GROUP BY article_contentid
