-- Reads, distinct readers, distinct articles and total dwell time per day.
SELECT dt, count(*) AS reads, count(DISTINCT user_id) AS readers, count(DISTINCT article_contentid) AS articles, sum(dwelltime) AS total_dwell FROM article_reads GROUP BY dt
