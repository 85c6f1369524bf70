-- Final content of the ingested corpus folder: the training-grade articles, each id once.
SELECT DISTINCT id, title, content FROM news_articles
WHERE regexp_matches(content, '^[\x{4E00}-\x{9FCC}]') AND length(content) > 5
