-- Distinct released (cuid, username) whose detail path no viewed path contains, ignoring case.
WITH pairs AS (
  SELECT DISTINCT cuid, author.username AS username FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
paths AS (SELECT DISTINCT lower(page_path) AS p FROM page_views)
SELECT cuid, username FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM paths WHERE contains(paths.p, lower('/details/' || pairs.username || '/' || pairs.cuid)))
