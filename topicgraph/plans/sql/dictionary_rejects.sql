-- Lexicon lines that loading skips, with the reason.
WITH f AS (
  SELECT dict_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fs
  FROM lexicon_lines)
SELECT dict_name, line_no, line,
       CASE WHEN coalesce(fs[1], '') = '' THEN 'empty_word' ELSE 'bad_freq' END AS reason
FROM f
WHERE coalesce(fs[1], '') = ''
   OR (len(fs) >= 3 AND NOT coalesce(regexp_matches(fs[3], '^[+-]?[0-9]+$')
                                     AND TRY_CAST(fs[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
