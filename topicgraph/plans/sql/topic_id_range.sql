-- Topic log rows with 2,720,000 <= id <= 2,724,634.
SELECT id, create_time, name FROM news_topics WHERE id BETWEEN 2720000 AND 2724634
