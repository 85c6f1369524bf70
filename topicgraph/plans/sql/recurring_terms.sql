-- Strings of two or more Han characters with 5 places or more, less often part of any longer string, and in no dictionary.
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
pos AS (SELECT id, run, unnest(range(1, length(run))) AS i FROM runs),
occ AS (SELECT id, substr(run, i, n) AS word FROM (SELECT *, unnest(range(2, length(run) - i + 2)) AS n FROM pos)),
cnt AS (SELECT word, count(*) AS count, count(DISTINCT id) AS docs FROM occ GROUP BY word HAVING count(*) >= 5),
longer AS (
  SELECT part, max(count) AS most
  FROM (SELECT substr(word, 2) AS part, count FROM cnt UNION ALL SELECT substr(word, 1, length(word) - 1), count FROM cnt)
  GROUP BY part)
SELECT word, count, docs FROM cnt LEFT JOIN longer ON part = word
WHERE count > coalesce(most, 0) AND word NOT IN (SELECT word FROM merged)
