-- Each day's seeds, grouped by links between a seed and its 10 nearest words, and named after the heaviest.
WITH RECURSIVE near AS (
WITH n AS (
  SELECT word, vector::DOUBLE[] AS vec,
         sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) AS nrm
  FROM word_vectors),
pairs AS (
  SELECT a.word, b.word AS neighbour,
         round(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
                    ELSE list_dot_product(a.vec, b.vec) / (a.nrm * b.nrm) END, 6) AS similarity
  FROM n a JOIN n b ON a.word <> b.word)
SELECT word, rank::INTEGER AS rank, neighbour, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbour) AS rank
  FROM pairs)
WHERE rank <= 10
),
counts AS (
WITH p AS (
  SELECT DISTINCT id, CAST(create_time AS DATE) AS day,
         CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
  FROM news_topics WHERE name IS NOT NULL AND create_time IS NOT NULL)
SELECT day, topic, count(*)::DOUBLE AS weight FROM p GROUP BY day, topic
),
seeds AS (SELECT day, topic AS word, weight FROM counts WHERE topic IN (SELECT word FROM word_vectors)),
links AS (
  SELECT a.day, a.word AS a, b.word AS b
  FROM seeds a JOIN near n ON n.word = a.word JOIN seeds b ON b.day = a.day AND b.word = n.neighbour),
both_ways AS (SELECT * FROM links UNION SELECT day, b, a FROM links),
reach AS (
  SELECT day, word, word AS other FROM seeds
  UNION
  SELECT r.day, r.word, l.b FROM reach r JOIN both_ways l ON l.day = r.day AND l.a = r.other)
SELECT r.day, r.word, any_value(s.weight) AS weight,
       first(o.word ORDER BY o.weight DESC, o.word) AS story, sum(o.weight) AS story_weight
FROM reach r JOIN seeds s ON s.day = r.day AND s.word = r.word JOIN seeds o ON o.day = r.day AND o.word = r.other
GROUP BY r.day, r.word
