-- Per day, topics that are vocabulary words with distinct-id counts as doubles.
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL)
SELECT day, topic AS word, count(*)::DOUBLE AS weight FROM p
WHERE topic IN (SELECT word FROM word_vectors) GROUP BY day, topic
