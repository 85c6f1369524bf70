-- Usable distinct topic rows whose create_time falls on 2018-07-15.
SELECT DISTINCT id, create_time,
       CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
FROM news_topics
WHERE name IS NOT NULL AND create_time >= TIMESTAMP '2018-07-15 00:00:00'
  AND create_time < TIMESTAMP '2018-07-16 00:00:00'
