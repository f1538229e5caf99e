-- One row per event and collection, then counted per month.
WITH named AS (SELECT DISTINCT abvName AS c FROM collections WHERE abvName IS NOT NULL),
members AS (
  SELECT DISTINCT objectCollection AS c, cuid FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND objectCollection IN (SELECT c FROM named)),
rel AS (
  SELECT DISTINCT lower(author.username) AS a, lower(cuid) AS c FROM objects_index
  WHERE status = 'released' AND cuid IS NOT NULL AND author.username IS NOT NULL),
admitted AS (
  SELECT page_path FROM (SELECT DISTINCT page_path FROM page_views) p
  WHERE NOT contains(page_path, '/unauthorized')
    AND EXISTS (SELECT 1 FROM rel WHERE contains(lower(p.page_path), '/details/' || rel.a || '/' || rel.c))),
happened AS (
  SELECT c, "timestamp" AS t, 's' AS kind, NULL::BLOB AS u, NULL::INT AS v
  FROM submissions s JOIN named ON c = s.collection
  UNION ALL
  SELECT c, ts, 'v', NULL, NULL
  FROM page_views JOIN admitted USING (page_path) JOIN members ON cuid = string_split(page_path, '/')[4]
  UNION ALL
  SELECT c, "timestamp", 'd', CASE WHEN octet_length(downloadedBy) = 12 THEN downloadedBy END, NULL
  FROM downloads d JOIN members m ON m.cuid = d.learningObject.cuid
  UNION ALL
  SELECT c, r.date, 'r', NULL, CASE WHEN r.value BETWEEN 1 AND 5 THEN r.value END
  FROM ratings r JOIN objects o ON lower(hex(o._id)) = r.source JOIN members m ON m.cuid = o.cuid)
SELECT c AS collection, date_trunc('month', timezone('UTC', t))::DATE AS month,
       count(*) FILTER (kind = 's') AS submissions, count(*) FILTER (kind = 'v') AS views,
       count(*) FILTER (kind = 'd') AS downloads, count(DISTINCT u) AS downloaders,
       count(*) FILTER (kind = 'r') AS ratings, avg(v) AS mean_rating
FROM happened WHERE t IS NOT NULL
GROUP BY ALL
