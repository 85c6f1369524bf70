-- Topics of 2018-07-15 that are vocabulary words, with distinct-id counts.
WITH p AS (
  SELECT DISTINCT id,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics
  WHERE name IS NOT NULL AND create_time >= TIMESTAMP '2018-07-15' AND create_time < TIMESTAMP '2018-07-16')
SELECT topic AS word, count(*)::DOUBLE AS weight FROM p
WHERE topic IN (SELECT word FROM word_vectors) GROUP BY topic
