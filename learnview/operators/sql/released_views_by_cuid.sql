-- Views per cuid (piece 3) over released detail paths, '/unauthorized' paths dropped.
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path),
kept AS (
  SELECT page_path, views FROM counts
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(counts.page_path), '/details/' || rel.a || '/' || rel.c)))
SELECT string_split(page_path, '/')[4] AS lo_cuid, sum(views)::BIGINT AS views
FROM kept WHERE string_split(page_path, '/')[4] IS NOT NULL GROUP BY 1
