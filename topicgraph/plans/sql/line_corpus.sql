-- Han-initial lines.
SELECT line_id, value FROM corpus_lines WHERE regexp_matches(value, '^[\x{4E00}-\x{9FCC}]')
