-- Per day, the ten non-empty topics whose mentions grew most over the previous calendar day.
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL),
c AS (SELECT day, topic, count(*)::DOUBLE AS weight FROM p WHERE topic <> '' GROUP BY day, topic),
g AS (
  SELECT c.day, c.topic, c.weight, coalesce(q.weight, 0.0) AS prev_weight, c.weight - coalesce(q.weight, 0.0) AS growth
  FROM c LEFT JOIN c q ON q.topic = c.topic AND q.day = c.day - INTERVAL 1 DAY)
SELECT day, rank::INTEGER AS rank, topic, weight, prev_weight, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, topic) AS rank FROM g)
WHERE rank <= 10
