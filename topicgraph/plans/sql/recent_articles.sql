-- Articles of 2018-07-05 to 2018-07-15 inclusive, repeats kept.
SELECT id, title, content FROM news_articles
WHERE create_time >= TIMESTAMP '2018-07-05' AND create_time < TIMESTAMP '2018-07-16'
