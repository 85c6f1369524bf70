-- Articles with 4,120,000 <= id <= 4,128,693, repeats kept.
SELECT id, title, content FROM news_articles WHERE id BETWEEN 4120000 AND 4128693
