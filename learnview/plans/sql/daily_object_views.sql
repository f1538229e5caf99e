-- Released detail-page views per UTC day and cuid (literal containment test).
WITH rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
paths AS (SELECT DISTINCT page_path FROM page_views),
admitted AS (
  SELECT page_path FROM paths
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(paths.page_path), '/details/' || rel.a || '/' || rel.c)))
SELECT CAST(timezone('UTC', v.ts) AS DATE) AS view_date, string_split(v.page_path, '/')[4] AS lo_cuid,
       count(*)::BIGINT AS views
FROM page_views v JOIN admitted USING (page_path)
WHERE string_split(v.page_path, '/')[4] IS NOT NULL
GROUP BY 1, 2
