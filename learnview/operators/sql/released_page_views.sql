-- Paths whose lower-cased text contains the lower-cased detail path of a released entry (literal test).
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path)
SELECT page_path, views FROM counts
WHERE EXISTS (SELECT 1 FROM rel WHERE contains(lower(counts.page_path), '/details/' || rel.a || '/' || rel.c))
