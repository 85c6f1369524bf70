-- The topic log as stored.
SELECT id, create_time, name FROM news_topics
