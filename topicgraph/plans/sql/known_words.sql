-- Trimmed first field of every line that has a tab, distinct.
SELECT DISTINCT regexp_replace(split_part(line, chr(9), 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
FROM known_word_lines WHERE strpos(line, chr(9)) > 0
