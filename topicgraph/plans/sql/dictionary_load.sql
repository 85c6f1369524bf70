-- Per file, the last valid line per word: word, tag, freq from tab fields with Java split and trim.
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
    AND (NOT three OR (regexp_matches(raw, '^[+-]?[0-9]+$') AND TRY_CAST(raw AS BIGINT) BETWEEN -2147483648 AND 2147483647)))
SELECT dict_name, word, tag, freq, layer, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY dict_name, word ORDER BY line_no DESC) AS r FROM ok) WHERE r = 1
