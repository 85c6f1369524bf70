-- Content with ASCII whitespace and U+3000 deleted, one row per distinct id.
SELECT DISTINCT id, regexp_replace(content, '[ \t\n\x0B\f\r\x{3000}]', '', 'g') AS normalized
FROM news_articles WHERE content IS NOT NULL
