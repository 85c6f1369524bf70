-- Two-hop graph per seed request: every entry expanded, then the request's distinct targets.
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
entries AS (
  SELECT request_id, (u.i - 1)::INTEGER AS pos, u.w AS word
  FROM seed_requests,
       LATERAL (SELECT unnest(s) AS w, generate_subscripts(s, 1) AS i
                FROM (SELECT string_split(regexp_replace(seeds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',') AS s)) u
  WHERE seeds IS NOT NULL),
hop1 AS (SELECT e.request_id, e.pos AS seed_pos, r.word AS src, r.rank, r.neighbour AS dst, r.similarity
         FROM ranked r JOIN entries e ON r.word = e.word WHERE r.rank <= 10),
front AS (SELECT DISTINCT request_id, dst AS word FROM hop1),
hop2 AS (SELECT f.request_id, NULL::INTEGER AS seed_pos, r.word AS src, r.rank, r.neighbour AS dst, r.similarity
         FROM ranked r JOIN front f ON r.word = f.word WHERE r.rank <= 5),
ids AS (SELECT word, (row_number() OVER (ORDER BY word) - 1)::BIGINT AS word_id FROM word_vectors),
edges AS (SELECT 1 AS hop, * FROM hop1 UNION ALL SELECT 2 AS hop, * FROM hop2)
SELECT e.request_id, e.hop::INTEGER AS hop, e.seed_pos, coalesce(a.word_id, -1) AS src_id, e.src,
       coalesce(b.word_id, -1) AS dst_id, e.dst, e.rank::INTEGER AS rank, e.similarity
FROM edges e LEFT JOIN ids a ON a.word = e.src LEFT JOIN ids b ON b.word = e.dst
