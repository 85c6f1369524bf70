-- Union all of the three Han-initial corpora with a source column.
SELECT 'files' AS source, path AS doc_key, content AS text FROM crawl_files
WHERE regexp_matches(path, '^corpus/[^/._][^/]*/[^/._][^/]*$') AND regexp_matches(content, '^[\x{4E00}-\x{9FCC}]')
UNION ALL
SELECT 'lines', CAST(line_id AS VARCHAR), value FROM corpus_lines WHERE regexp_matches(value, '^[\x{4E00}-\x{9FCC}]')
UNION ALL
SELECT DISTINCT 'articles', CAST(id AS VARCHAR), content FROM news_articles
WHERE content IS NOT NULL AND regexp_matches(content, '^[\x{4E00}-\x{9FCC}]')
