-- The two-hop graph for the current date (no rows when the log has none for it).
WITH n AS (
  SELECT word, vector::DOUBLE[] AS vec,
         sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) AS nrm
  FROM word_vectors),
ranked AS (
  SELECT word, neighbour, similarity,
         row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbour) AS rank
  FROM (SELECT a.word, b.word AS neighbour,
               round(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
                          ELSE list_dot_product(a.vec, b.vec) / (a.nrm * b.nrm) END, 6) AS similarity
        FROM n a JOIN n b ON a.word <> b.word)),
seeds AS (
  SELECT DISTINCT topic AS word FROM (
    SELECT CASE WHEN strpos(name, '#') > 0 THEN substr(name, 1, strpos(name, '#') - 1) ELSE name END AS topic
    FROM news_topics
    WHERE name IS NOT NULL AND CAST(create_time AS DATE) = current_date)
  WHERE topic IN (SELECT word FROM word_vectors)),
hop1 AS (SELECT r.word AS src, r.rank, r.neighbour AS dst, r.similarity FROM ranked r JOIN seeds s ON r.word = s.word WHERE r.rank <= 10),
hop2 AS (SELECT r.word AS src, r.rank, r.neighbour AS dst, r.similarity FROM ranked r
         WHERE r.rank <= 5 AND r.word IN (SELECT dst FROM hop1)),
ids AS (SELECT word, (row_number() OVER (ORDER BY word) - 1)::BIGINT AS word_id FROM word_vectors),
edges AS (SELECT 1 AS hop, * FROM hop1 UNION ALL SELECT 2 AS hop, * FROM hop2)
SELECT e.hop::INTEGER AS hop, coalesce(a.word_id, -1) AS src_id, e.src, coalesce(b.word_id, -1) AS dst_id, e.dst, e.rank::INTEGER AS rank, e.similarity
FROM edges e LEFT JOIN ids a ON a.word = e.src LEFT JOIN ids b ON b.word = e.dst
