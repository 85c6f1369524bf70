-- Top 10 new words of each article (at least 2 occurrences in it).
WITH merged AS (
WITH f AS (
  SELECT dict_name, layer, line_no,
         list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fs
  FROM lexicon_lines),
p AS (
  SELECT dict_name, layer, line_no, fs[1] AS word,
         CASE WHEN len(fs) >= 3 THEN fs[2] ELSE 'userDefine' END AS tag,
         CASE WHEN len(fs) >= 3 THEN TRY_CAST(fs[3] AS BIGINT) ELSE 10 END AS freq,
         len(fs) >= 3 AS three, fs[3] AS raw
  FROM f),
ok AS (
  SELECT * FROM p
  WHERE coalesce(word, '') <> ''
    AND (NOT three OR (regexp_matches(raw, '^[+-]?[0-9]+$') AND TRY_CAST(raw AS BIGINT) BETWEEN -2147483648 AND 2147483647))),
per_file AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dict_name, word ORDER BY line_no DESC) AS r FROM ok) WHERE r = 1)
SELECT word, tag, freq, layer FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY layer DESC, dict_name DESC) AS r2 FROM per_file) WHERE r2 = 1
),
docs AS (SELECT DISTINCT id, content FROM news_articles WHERE content IS NOT NULL),
runs AS (
  SELECT id, unnest(regexp_extract_all(regexp_replace(content, '[ \t\n\x0B\f\r\x{3000}]', '', 'g'),
                                      '[\x{4E00}-\x{9FFF}]+')) AS run
  FROM docs),
pos AS (SELECT id, run, unnest(range(1, length(run) + 1)) AS i FROM runs),
occ AS (
  SELECT id, substr(run, i, n) AS gram, n AS len,
         CASE WHEN i > 1 THEN substr(run, i - 1, 1) END AS lft,
         CASE WHEN i + n <= length(run) THEN substr(run, i + n, 1) END AS rgt
  FROM pos, (SELECT unnest([1, 2, 3, 4]) AS n) ns
  WHERE i + n - 1 <= length(run)),
cnt AS (SELECT id, gram, len, count(*) AS c FROM occ GROUP BY ALL),
h AS (SELECT id, sum(length(run)) AS hh FROM runs GROUP BY ALL),
cand AS (SELECT * FROM cnt WHERE len >= 2 AND c >= 2 AND gram NOT IN (SELECT word FROM merged)),
coh AS (
  SELECT x.id, x.gram, x.c,
         min(ln(x.c * h.hh / (a.c * b.c))) AS cohesion
  FROM (SELECT cand.*, unnest(range(1, len)) AS k FROM cand) x
  JOIN cnt a ON a.id = x.id AND a.gram = substr(x.gram, 1, k)
  JOIN cnt b ON b.id = x.id AND b.gram = substr(x.gram, k + 1)
  JOIN h ON h.id = x.id
  GROUP BY ALL),
co AS (SELECT o.* FROM occ o JOIN cand ON o.id = cand.id AND o.gram = cand.gram),
el AS (SELECT id, gram, lft, count(*) AS c FROM co GROUP BY ALL),
er AS (SELECT id, gram, rgt, count(*) AS c FROM co GROUP BY ALL),
hl AS (SELECT id, gram, ln(sum(c)) - sum(CASE WHEN lft IS NOT NULL THEN c * ln(c) ELSE 0 END) / sum(c) AS e
       FROM el GROUP BY ALL),
hr AS (SELECT id, gram, ln(sum(c)) - sum(CASE WHEN rgt IS NOT NULL THEN c * ln(c) ELSE 0 END) / sum(c) AS e
       FROM er GROUP BY ALL),
scored AS (
  SELECT coh.id, coh.gram AS word,
         coh.cohesion * least(hl.e, hr.e) AS score, coh.c AS count
  FROM coh JOIN hl ON hl.id = coh.id AND hl.gram = coh.gram
           JOIN hr ON hr.id = coh.id AND hr.gram = coh.gram),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, word) AS rk FROM scored WHERE score > 0)
SELECT id AS doc_id, word, score FROM ranked WHERE rk <= 10
