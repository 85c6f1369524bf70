-- The ten rows with the smallest distinct ids.
SELECT DISTINCT id, create_time, name FROM news_topics
WHERE id IN (SELECT DISTINCT id FROM news_topics ORDER BY id LIMIT 10)
