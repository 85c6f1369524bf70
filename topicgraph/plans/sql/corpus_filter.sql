-- Distinct articles whose content starts with a Han character and is longer than 5.
SELECT DISTINCT id, title, content FROM news_articles
WHERE regexp_matches(content, '^[\x{4E00}-\x{9FCC}]') AND length(content) > 5
