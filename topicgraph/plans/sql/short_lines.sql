-- Han-initial lines of at most five characters.
SELECT line_id, value AS word FROM corpus_lines
WHERE regexp_matches(value, '^[\x{4E00}-\x{9FCC}]') AND length(value) <= 5
