-- Forced-split rules: alternating word and tag fields, the phrase is the words joined.
WITH f AS (
  SELECT line_no, list_transform(string_split(line, chr(9)),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fs
  FROM ambiguity_lines),
ok AS (SELECT * FROM f WHERE len(fs) > 0 AND len(fs) % 2 = 0 AND NOT list_contains(fs, ''))
SELECT line_no,
       array_to_string(list_transform(range(0, len(fs) // 2), lambda i: fs[2 * i + 1]), '') AS phrase,
       list_transform(range(0, len(fs) // 2), lambda i: {'word': fs[2 * i + 1], 'tag': fs[2 * i + 2]}) AS parts
FROM ok
