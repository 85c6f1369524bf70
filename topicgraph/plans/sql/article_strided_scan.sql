-- The whole article table.
SELECT id, title, content, create_time FROM news_articles
