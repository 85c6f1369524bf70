-- The corpus tree listed two levels deep, skipping top-level dot names.
WITH s AS (SELECT string_split(substr(path, 8), '/') AS p FROM crawl_files WHERE starts_with(path, 'corpus/')),
e AS (
  SELECT CASE WHEN len(p) = 1 THEN 'corpus/' || p[1] ELSE 'corpus/' || p[1] || '/' || p[2] END AS path,
         len(p) > 2 AS is_dir
  FROM s WHERE NOT starts_with(p[1], '.'))
SELECT path, bool_or(is_dir) AS is_dir FROM e GROUP BY path
