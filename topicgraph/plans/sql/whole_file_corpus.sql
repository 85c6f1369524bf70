-- Files exactly two levels below the corpus folder, no hidden names, starting with a Han character.
SELECT path, content AS value FROM crawl_files
WHERE regexp_matches(path, '^corpus/[^/._][^/]*/[^/._][^/]*$') AND regexp_matches(content, '^[\x{4E00}-\x{9FCC}]')
