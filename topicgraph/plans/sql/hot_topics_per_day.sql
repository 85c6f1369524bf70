-- Ten most mentioned non-empty topics per day.
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL),
c AS (SELECT day, topic, count(*)::DOUBLE AS weight FROM p WHERE topic <> '' GROUP BY day, topic)
SELECT day, rank::INTEGER AS rank, topic, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY weight DESC, topic) AS rank FROM c)
WHERE rank <= 10
