-- Per day: mentions and distinct topics, and the share the vocabulary covers.
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL),
c AS (SELECT day, topic, count(*) AS weight FROM p GROUP BY day, topic)
SELECT day, sum(weight)::BIGINT AS mentions,
       coalesce(sum(weight) FILTER (WHERE topic IN (SELECT word FROM word_vectors)), 0)::BIGINT AS known_mentions,
       count(*)::BIGINT AS topics,
       count(*) FILTER (WHERE topic IN (SELECT word FROM word_vectors))::BIGINT AS known_topics
FROM c GROUP BY day
