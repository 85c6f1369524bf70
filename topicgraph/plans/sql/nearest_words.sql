-- Exact top-10 neighbours of every vocabulary word by cosine rounded to 6 places, then word.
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
