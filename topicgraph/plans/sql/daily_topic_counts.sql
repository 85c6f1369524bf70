-- Distinct usable ids per (day, topic), as a double.
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL)
SELECT day, topic, count(*)::DOUBLE AS weight FROM p GROUP BY day, topic
