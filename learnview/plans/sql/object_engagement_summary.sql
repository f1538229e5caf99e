-- Per cuid found in released views, downloads or ratings: the three counts, zero where none.
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
counts AS (SELECT page_path, count(*)::BIGINT AS views FROM page_views GROUP BY page_path),
kept AS (
  SELECT page_path, views FROM counts
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(counts.page_path), '/details/' || rel.a || '/' || rel.c))),
v AS (SELECT string_split(page_path, '/')[4] AS cuid, sum(views)::BIGINT AS views
      FROM kept WHERE string_split(page_path, '/')[4] IS NOT NULL GROUP BY 1),
d AS (SELECT learningObject.cuid AS cuid, count(*)::BIGINT AS downloads FROM downloads
      WHERE learningObject.cuid IS NOT NULL GROUP BY 1),
r AS (SELECT o.cuid, count(*)::BIGINT AS ratings FROM ratings x JOIN objects o ON lower(hex(o._id)) = x.source
      WHERE o.cuid IS NOT NULL GROUP BY 1),
k AS (SELECT cuid FROM v UNION SELECT cuid FROM d UNION SELECT cuid FROM r)
SELECT k.cuid, coalesce(v.views, 0)::BIGINT AS views, coalesce(d.downloads, 0)::BIGINT AS downloads,
       coalesce(r.ratings, 0)::BIGINT AS ratings
FROM k LEFT JOIN v USING (cuid) LEFT JOIN d USING (cuid) LEFT JOIN r USING (cuid)
